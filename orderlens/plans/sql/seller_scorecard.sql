, sold AS (
  SELECT i.*, o.order_delivered_carrier_date AS handed, CAST(o.order_delivered_customer_date AS DATE) AS arrived,
         CAST(o.order_estimated_delivery_date AS DATE) AS promised
  FROM (SELECT DISTINCT * FROM order_items) i JOIN orders_d o USING (order_id) WHERE o.order_status = 'delivered'
)
SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS orders, sum(price) AS revenue, sum(freight_value) AS freight,
  100.0 * count(*) FILTER (handed > shipping_limit_date) / nullif(count(handed), 0) AS late_handover_pct,
  100.0 * count(DISTINCT order_id) FILTER (arrived > promised) / nullif(count(DISTINCT order_id) FILTER (arrived IS NOT NULL), 0) AS late_delivery_pct
FROM sold GROUP BY seller_id
