SELECT s.customer_state, CAST(s.d AS DATE) AS date, CAST(COALESCE(r.rev, 0) AS DOUBLE) AS revenue
FROM (
  SELECT customer_state, unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
  FROM master WHERE customer_state IS NOT NULL GROUP BY customer_state
) s LEFT JOIN (
  SELECT customer_state, date, sum(payment_value) AS rev FROM master WHERE customer_state IS NOT NULL GROUP BY 1, 2
) r ON r.customer_state = s.customer_state AND r.date = CAST(s.d AS DATE)
