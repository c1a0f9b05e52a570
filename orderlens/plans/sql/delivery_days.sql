SELECT order_id,
       CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS INTEGER) AS delivery_days
FROM (SELECT DISTINCT order_id, order_purchase_timestamp, order_delivered_customer_date FROM purchase_orders)
