SELECT d.date, COALESCE(o.rev, 0) AS revenue, d.revenue AS item_grain_revenue
FROM daily d LEFT JOIN (
  SELECT date, CAST(sum(pv) AS DOUBLE) AS rev FROM (SELECT DISTINCT order_id, date, payment_value AS pv FROM master) GROUP BY date
) o USING (date)
