, ids AS (SELECT order_id FROM purchase_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments),
summed AS (
  SELECT x.order_id, (SELECT max(order_status) FROM orders_d o WHERE o.order_id = x.order_id) AS order_status,
    COALESCE((SELECT sum(price + freight_value) FROM items_d i WHERE i.order_id = x.order_id), 0) AS charged,
    COALESCE((SELECT sum(payment_value) FROM pay_d p WHERE p.order_id = x.order_id), 0) AS paid
  FROM ids x
)
SELECT order_id, order_status,
  CASE WHEN order_id NOT IN (SELECT order_id FROM purchase_orders) THEN 'no_order'
       WHEN order_id NOT IN (SELECT order_id FROM order_items) THEN 'no_items'
       WHEN order_id NOT IN (SELECT order_id FROM order_payments) THEN 'no_payment'
       WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS reason,
  charged, paid, paid - charged AS difference
FROM summed WHERE paid <> charged
