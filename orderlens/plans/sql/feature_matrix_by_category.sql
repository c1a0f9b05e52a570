SELECT * FROM (
  WITH cat_days AS (
    SELECT s.category_en, CAST(s.d AS DATE) AS date, CAST(COALESCE(r.rev, 0) AS DOUBLE) AS revenue
    FROM (
      SELECT category_en, unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
      FROM master WHERE category_en IS NOT NULL GROUP BY category_en
    ) s LEFT JOIN (
      SELECT category_en, date, sum(payment_value) AS rev FROM master WHERE category_en IS NOT NULL GROUP BY 1, 2
    ) r ON r.category_en = s.category_en AND r.date = CAST(s.d AS DATE)
  ),
  f AS (
    SELECT category_en, date, revenue,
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
    FROM cat_days
    WINDOW w AS (PARTITION BY category_en ORDER BY date),
           w7 AS (PARTITION BY category_en ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w14 AS (PARTITION BY category_en ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           w30 AS (PARTITION BY category_en ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
  )
  SELECT * FROM f
  WHERE lag_30 IS NOT NULL AND rolling_mean_30 IS NOT NULL AND rolling_std_30 IS NOT NULL
)
