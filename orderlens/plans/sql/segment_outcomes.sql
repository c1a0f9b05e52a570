, cut AS (SELECT max(date) - 90 AS day FROM master),
past AS (
  SELECT customer_id, max(date) AS last_day, count(DISTINCT order_id) AS frequency, sum(payment_value) AS monetary
  FROM master WHERE date <= (SELECT day FROM cut) GROUP BY customer_id
),
edges AS (
  SELECT count(*) AS n, max(last_day) AS latest, quantile_cont((SELECT max(last_day) FROM past) - last_day, [0.25, 0.5, 0.75]) AS rq,
         quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS mq FROM past
),
scored AS (
  SELECT customer_id, monetary,
    4 - (((latest - last_day) > rq[1])::INT + ((latest - last_day) > rq[2])::INT + ((latest - last_day) > rq[3])::INT) AS r,
    greatest(1, (4 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) + n - 2) // (n - 1)) AS f,
    1 + (monetary > mq[1])::INT + (monetary > mq[2])::INT + (monetary > mq[3])::INT AS m
  FROM past, edges
),
placed AS (
  SELECT customer_id, monetary,
    CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal' WHEN r >= 3 AND f = 1 THEN 'Recent'
         WHEN r <= 2 AND f >= 3 THEN 'At Risk' WHEN r = 1 AND f = 1 THEN 'Lost' ELSE 'Needs Attention' END AS segment
  FROM scored
),
later AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, sum(payment_value) AS spent
  FROM master WHERE date > (SELECT day FROM cut) GROUP BY customer_id
)
SELECT segment, count(*) AS customers, CAST(COALESCE(sum(monetary), 0) AS DOUBLE) AS past_monetary, count(orders) AS buyers,
  100.0 * count(orders) / count(*) AS buyers_pct, COALESCE(sum(orders), 0) AS later_orders, CAST(COALESCE(sum(spent), 0) AS DOUBLE) AS later_revenue
FROM placed FULL JOIN later USING (customer_id) GROUP BY segment
