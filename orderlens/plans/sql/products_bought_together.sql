, lines AS (SELECT DISTINCT order_id, product_id FROM master),
alone AS (SELECT product_id, count(*) AS orders FROM lines GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
  CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM lines) / (a.orders * b.orders) AS lift
FROM pairs p JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
