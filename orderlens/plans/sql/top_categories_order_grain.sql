SELECT CAST(row_number() OVER (ORDER BY rev DESC, category_en) AS INTEGER) AS rank, category_en, rev AS revenue
FROM (
  SELECT category_en, sum(CAST(m.payment_value AS DOUBLE) / c.n) AS rev
  FROM master m JOIN (SELECT order_id, count(*) AS n FROM master GROUP BY order_id) c USING (order_id)
  WHERE category_en IS NOT NULL GROUP BY 1
) ORDER BY rank LIMIT 15
