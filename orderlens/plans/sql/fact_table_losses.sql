SELECT reason, order_status, CAST(sum(items) AS BIGINT) AS items, count(DISTINCT order_id) AS orders,
       sum(item_value) AS item_value, sum(paid) AS paid
FROM (
  SELECT x.order_id, x.reason, x.order_status, sum(x.items) AS items, sum(x.item_value) AS item_value,
         COALESCE((SELECT sum(p.payment_value) FROM pay_d p WHERE p.order_id = x.order_id), 0) AS paid
  FROM (
    SELECT i.order_id, o.order_status, 1 AS items, i.price + i.freight_value AS item_value,
      CASE WHEN o.order_id IS NULL THEN 'no_order'
           WHEN i.product_id NOT IN (SELECT product_id FROM products) THEN 'no_product'
           WHEN i.order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payment'
           WHEN o.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'no_customer'
           WHEN o.order_status <> 'delivered' THEN 'not_delivered' ELSE 'kept' END AS reason
    FROM items_d i LEFT JOIN orders_d o USING (order_id)
    UNION ALL
    SELECT o.order_id, o.order_status, 0, 0, 'no_items' FROM orders_d o WHERE o.order_id NOT IN (SELECT order_id FROM order_items)
  ) x
  GROUP BY ALL
)
GROUP BY reason, order_status
