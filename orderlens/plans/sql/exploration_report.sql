SELECT CAST(count(*) AS BIGINT) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT category_en) AS BIGINT) AS categories
FROM master
