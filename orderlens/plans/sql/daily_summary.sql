SELECT CAST(count(*) AS BIGINT) AS days, avg(revenue) AS mean_revenue, max(revenue) AS max_revenue,
       CAST(count(*) FILTER (WHERE revenue = 0) AS BIGINT) AS zero_days
FROM daily
