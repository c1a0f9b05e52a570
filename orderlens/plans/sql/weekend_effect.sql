SELECT CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, CAST(count(*) AS BIGINT) AS days,
       avg(revenue) AS mean_revenue
FROM daily GROUP BY 1
