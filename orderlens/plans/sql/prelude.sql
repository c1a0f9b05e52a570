WITH
orders_d AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM purchase_orders
),
items_d AS (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items),
pay_d AS (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments),
pay_tot AS (
  SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(22,2)) AS payment_value
  FROM pay_d WHERE order_id IS NOT NULL GROUP BY order_id
),
prod AS (
  SELECT p.product_id, p.product_category_name,
         COALESCE(t.product_category_name_english, p.product_category_name) AS category_en
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
master AS (
  SELECT o.order_id, i.order_item_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         i.product_id, i.price, i.freight_value, pr.product_category_name, pr.category_en, pt.payment_value,
         c.customer_state, c.customer_city,
         CAST(o.order_purchase_timestamp AS DATE) AS date,
         CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
         CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
         CAST(quarter(o.order_purchase_timestamp) AS INTEGER) AS quarter,
         CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS hour,
         CAST(isodow(o.order_purchase_timestamp) - 1 AS INTEGER) AS dayofweek,
         CAST(floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS INTEGER) AS delivery_days
  FROM items_d i
  JOIN orders_d o ON i.order_id = o.order_id
  JOIN pay_tot pt ON pt.order_id = o.order_id
  JOIN prod pr ON pr.product_id = i.product_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
),
daily_sum AS (SELECT date, SUM(payment_value) AS revenue FROM master GROUP BY date),
daily AS (
  SELECT CAST(g.d AS DATE) AS date, CAST(COALESCE(s.revenue, 0) AS DOUBLE) AS revenue
  FROM (SELECT unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM master) g
  LEFT JOIN daily_sum s ON s.date = CAST(g.d AS DATE)
),
holidays AS (
  SELECT make_date(y, m, d) AS holiday
  FROM range(2016, 2019) ty(y), (VALUES (1,1),(4,21),(5,1),(9,7),(10,12),(11,2),(11,15),(12,25)) f(m, d)
  UNION
  SELECT CAST(make_date(y, 11, 22) + INTERVAL ((11 - isodow(make_date(y, 11, 22))) % 7) DAY + INTERVAL 1 DAY AS DATE)
  FROM range(2016, 2019) ty(y)
),
feat_all AS (
  SELECT date, revenue,
    lag(revenue, 7) OVER w AS lag_7,
    lag(revenue, 14) OVER w AS lag_14,
    lag(revenue, 30) OVER w AS lag_30,
    CASE WHEN count(revenue) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS rolling_mean_7,
    CASE WHEN count(revenue) OVER w7 = 7 THEN stddev_samp(revenue) OVER w7 END AS rolling_std_7,
    CASE WHEN count(revenue) OVER w14 = 14 THEN avg(revenue) OVER w14 END AS rolling_mean_14,
    CASE WHEN count(revenue) OVER w14 = 14 THEN stddev_samp(revenue) OVER w14 END AS rolling_std_14,
    CASE WHEN count(revenue) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS rolling_mean_30,
    CASE WHEN count(revenue) OVER w30 = 30 THEN stddev_samp(revenue) OVER w30 END AS rolling_std_30,
    CAST(month(date) AS INTEGER) AS month,
    CAST(quarter(date) AS INTEGER) AS quarter,
    CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
    CAST(day(date) AS INTEGER) AS day,
    CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    CAST(date_diff('day', date, last_day(date)) AS INTEGER) AS days_to_month_end,
    CAST(week(date) AS INTEGER) AS week_of_year,
    sin(2 * pi() * month(date) / 12) AS month_sin,
    cos(2 * pi() * month(date) / 12) AS month_cos,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_sin,
    cos(2 * pi() * (isodow(date) - 1) / 7) AS dayofweek_cos,
    CAST(CASE WHEN date IN (SELECT holiday FROM holidays) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday,
    CAST(CASE WHEN CAST(date + INTERVAL 1 DAY AS DATE) IN (SELECT holiday FROM holidays) THEN 1 ELSE 0 END AS INTEGER) AS is_pre_holiday,
    CAST(CASE WHEN CAST(date - INTERVAL 1 DAY AS DATE) IN (SELECT holiday FROM holidays) THEN 1 ELSE 0 END AS INTEGER) AS is_post_holiday
  FROM daily
  WINDOW w AS (ORDER BY date),
         w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w14 AS (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
         w30 AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
fm AS (
  SELECT * FROM feat_all
  WHERE lag_7 IS NOT NULL AND lag_14 IS NOT NULL AND lag_30 IS NOT NULL
    AND rolling_mean_7 IS NOT NULL AND rolling_std_7 IS NOT NULL AND rolling_mean_14 IS NOT NULL
    AND rolling_std_14 IS NOT NULL AND rolling_mean_30 IS NOT NULL AND rolling_std_30 IS NOT NULL
),
fm_num AS (SELECT *, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n FROM fm),
folds AS (
  SELECT f.fold, x.date, x.revenue, x.lag_7,
         CASE WHEN x.i < x.n - (6 - f.fold) * (x.n // 6) THEN 'train'
              WHEN x.i < x.n - (5 - f.fold) * (x.n // 6) THEN 'test' END AS role
  FROM fm_num x, (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 6)) f
),
rfm_b AS (
  SELECT customer_id,
         CAST(date_diff('day', max(date), (SELECT max(date) FROM master) + 1) AS INTEGER) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(payment_value) AS DOUBLE) AS monetary
  FROM master WHERE customer_id IS NOT NULL GROUP BY customer_id
),
rfm_q AS (
  SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS rq, quantile_cont(monetary, [0.25, 0.5, 0.75]) AS mq,
         count(*) AS n
  FROM rfm_b
),
rfm_s AS (
  SELECT b.customer_id, b.recency, b.frequency, b.monetary,
    CAST(5 - (1 + (b.recency > q.rq[1])::INT + (b.recency > q.rq[2])::INT + (b.recency > q.rq[3])::INT) AS INTEGER) AS R_score,
    CAST(CASE WHEN q.n <= 1 THEN 1 ELSE greatest(1, (4 * (row_number() OVER (ORDER BY b.frequency, b.customer_id) - 1) + q.n - 2) // (q.n - 1)) END AS INTEGER) AS F_score,
    CAST(1 + (b.monetary > q.mq[1])::INT + (b.monetary > q.mq[2])::INT + (b.monetary > q.mq[3])::INT AS INTEGER) AS M_score
  FROM rfm_b b, rfm_q q
),
rfm_seg AS (
  SELECT customer_id, recency, frequency, monetary, R_score, F_score, M_score,
         CAST(R_score + F_score + M_score AS INTEGER) AS RFM_total,
         CASE WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Champions'
              WHEN R_score >= 3 AND F_score >= 2 THEN 'Loyal'
              WHEN R_score >= 3 AND F_score = 1 THEN 'Recent'
              WHEN R_score <= 2 AND F_score >= 3 THEN 'At Risk'
              WHEN R_score = 1 AND F_score = 1 THEN 'Lost'
              ELSE 'Needs Attention' END AS segment
  FROM rfm_s
),
cohort_base AS (
  SELECT DISTINCT customer_id, date_trunc('month', date) AS m FROM master WHERE customer_id IS NOT NULL
),
cohorts AS (
  SELECT CAST(c.first_m AS DATE) AS cohort_month,
         CAST((year(b.m) * 12 + month(b.m)) - (year(c.first_m) * 12 + month(c.first_m)) AS INTEGER) AS cohort_index,
         CAST(count(*) AS BIGINT) AS customers
  FROM cohort_base b JOIN (SELECT customer_id, min(m) AS first_m FROM cohort_base GROUP BY customer_id) c USING (customer_id)
  GROUP BY 1, 2
)
