, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM master
),
snap AS (
  SELECT m.month, t.customer_id, max(t.date) AS last_day, count(DISTINCT t.order_id) AS frequency, sum(t.payment_value) AS monetary
  FROM months m JOIN master t ON t.date < m.month + INTERVAL 1 MONTH
  WHERE t.customer_id IS NOT NULL GROUP BY m.month, t.customer_id
),
measured AS (
  SELECT *, date_diff('day', last_day, max(last_day) OVER (PARTITION BY month) + 1) AS recency FROM snap
),
edges AS (
  SELECT month, count(*) AS n, quantile_cont(recency, [0.25, 0.5, 0.75]) AS rq, quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS mq
  FROM measured GROUP BY month
),
scored AS (
  SELECT x.month, x.customer_id, CAST(x.monetary AS DOUBLE) AS monetary,
    4 - ((x.recency > e.rq[1])::INT + (x.recency > e.rq[2])::INT + (x.recency > e.rq[3])::INT) AS r,
    CASE WHEN e.n <= 1 THEN 1 ELSE greatest(1, (4 * (row_number() OVER (PARTITION BY x.month ORDER BY x.frequency, x.customer_id) - 1) + e.n - 2) // (e.n - 1)) END AS f,
    1 + (x.monetary > e.mq[1])::INT + (x.monetary > e.mq[2])::INT + (x.monetary > e.mq[3])::INT AS m
  FROM measured x JOIN edges e USING (month)
),
placed AS (
  SELECT month, customer_id, monetary,
    CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal' WHEN r >= 3 AND f = 1 THEN 'Recent'
         WHEN r <= 2 AND f >= 3 THEN 'At Risk' WHEN r = 1 AND f = 1 THEN 'Lost' ELSE 'Needs Attention' END AS segment
  FROM scored
)
SELECT now.month, prior.segment AS from_segment, now.segment AS to_segment, count(*) AS customers, sum(now.monetary) AS monetary
FROM placed now LEFT JOIN placed prior ON prior.customer_id = now.customer_id AND prior.month = CAST(now.month - INTERVAL 1 MONTH AS DATE)
GROUP BY ALL
