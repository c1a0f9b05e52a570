SELECT CAST(date_trunc('month', date) AS DATE) AS month, category_en, CAST(sum(payment_value) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM master GROUP BY 1, 2
