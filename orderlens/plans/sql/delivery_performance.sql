, arrived AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
    CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late,
    floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS days
  FROM orders_d o LEFT JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT month, customer_state, count(*) AS orders, count(*) FILTER (late) AS late_orders, 100.0 * count(*) FILTER (late) / count(*) AS late_pct,
  quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM arrived GROUP BY month, customer_state
