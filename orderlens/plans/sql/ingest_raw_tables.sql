SELECT 'purchase_orders' AS table_name, CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - d.n AS BIGINT) AS repeated,
       CAST(q.n AS BIGINT) AS quarantined, CAST(d.n - q.n AS BIGINT) AS rows_written
FROM (SELECT count(*) AS n FROM purchase_orders) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM purchase_orders)) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM purchase_orders) WHERE order_id IS NULL OR order_purchase_timestamp IS NULL) q
UNION ALL
SELECT 'order_items' AS table_name, CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - d.n AS BIGINT) AS repeated,
       CAST(q.n AS BIGINT) AS quarantined, CAST(d.n - q.n AS BIGINT) AS rows_written
FROM (SELECT count(*) AS n FROM order_items) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_items)) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NULL OR price IS NULL) q
UNION ALL
SELECT 'order_payments' AS table_name, CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - d.n AS BIGINT) AS repeated,
       CAST(q.n AS BIGINT) AS quarantined, CAST(d.n - q.n AS BIGINT) AS rows_written
FROM (SELECT count(*) AS n FROM order_payments) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_payments)) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NULL) q
UNION ALL
SELECT 'products' AS table_name, CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - d.n AS BIGINT) AS repeated,
       CAST(q.n AS BIGINT) AS quarantined, CAST(d.n - q.n AS BIGINT) AS rows_written
FROM (SELECT count(*) AS n FROM products) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM products)) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NULL) q
UNION ALL
SELECT 'customers' AS table_name, CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - d.n AS BIGINT) AS repeated,
       CAST(q.n AS BIGINT) AS quarantined, CAST(d.n - q.n AS BIGINT) AS rows_written
FROM (SELECT count(*) AS n FROM customers) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM customers)) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NULL) q
UNION ALL
SELECT 'category_translation' AS table_name, CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - d.n AS BIGINT) AS repeated,
       CAST(q.n AS BIGINT) AS quarantined, CAST(d.n - q.n AS BIGINT) AS rows_written
FROM (SELECT count(*) AS n FROM category_translation) r,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM category_translation)) d,
     (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM category_translation) WHERE product_category_name IS NULL) q
