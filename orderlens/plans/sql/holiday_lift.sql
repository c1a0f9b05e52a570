SELECT normal_mean, holiday_mean,
       CASE WHEN normal_mean <> 0 THEN (holiday_mean / normal_mean - 1) * 100 END AS lift_pct
FROM (
  SELECT avg(revenue) FILTER (WHERE date NOT IN (SELECT holiday FROM holidays)) AS normal_mean,
         avg(revenue) FILTER (WHERE date IN (SELECT holiday FROM holidays)) AS holiday_mean
  FROM daily
)
