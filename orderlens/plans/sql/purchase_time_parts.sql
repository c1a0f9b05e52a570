SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS dayofweek
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM purchase_orders)
