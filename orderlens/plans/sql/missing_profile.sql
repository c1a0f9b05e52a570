SELECT column_name, null_count,
       CAST(CASE WHEN rows > 0 THEN round(CAST(null_count AS DECIMAL(38,10)) * 100 / rows, 2) ELSE 0 END AS DOUBLE) AS null_pct
FROM (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS order_id, count(*) FILTER (WHERE order_item_id IS NULL) AS order_item_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE order_status IS NULL) AS order_status,
    count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS order_purchase_timestamp,
    count(*) FILTER (WHERE order_approved_at IS NULL) AS order_approved_at,
    count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS order_delivered_carrier_date,
    count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS order_delivered_customer_date,
    count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS order_estimated_delivery_date,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE price IS NULL) AS price,
    count(*) FILTER (WHERE freight_value IS NULL) AS freight_value,
    count(*) FILTER (WHERE product_category_name IS NULL) AS product_category_name,
    count(*) FILTER (WHERE category_en IS NULL) AS category_en, count(*) FILTER (WHERE payment_value IS NULL) AS payment_value,
    count(*) FILTER (WHERE customer_state IS NULL) AS customer_state, count(*) FILTER (WHERE customer_city IS NULL) AS customer_city,
    count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE year IS NULL) AS year,
    count(*) FILTER (WHERE month IS NULL) AS month, count(*) FILTER (WHERE quarter IS NULL) AS quarter,
    count(*) FILTER (WHERE hour IS NULL) AS hour, count(*) FILTER (WHERE dayofweek IS NULL) AS dayofweek,
    count(*) FILTER (WHERE delivery_days IS NULL) AS delivery_days
  FROM master
) UNPIVOT (null_count FOR column_name IN (order_id, order_item_id, customer_id, order_status, order_purchase_timestamp,
  order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, product_id,
  price, freight_value, product_category_name, category_en, payment_value, customer_state, customer_city, date, year, month,
  quarter, hour, dayofweek, delivery_days))
