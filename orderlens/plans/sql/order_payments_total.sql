SELECT order_id, payment_value FROM pay_tot
