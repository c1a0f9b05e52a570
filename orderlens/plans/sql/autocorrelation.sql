SELECT CAST(h.lag AS INTEGER) AS lag,
       CASE WHEN s.den <> 0 THEN sum((a.revenue - s.m) * (b.revenue - s.m)) / s.den END AS acf,
       1.959964 / sqrt(s.n) AS band95, 2.575829 / sqrt(s.n) AS band99
FROM (SELECT count(*) AS n, avg(revenue) AS m, sum((revenue - (SELECT avg(revenue) FROM daily)) ^ 2) AS den FROM daily) s,
     (SELECT range AS lag FROM range(1, 61)) h,
     (SELECT row_number() OVER (ORDER BY date) AS t, revenue FROM daily) a,
     (SELECT row_number() OVER (ORDER BY date) AS t, revenue FROM daily) b
WHERE h.lag < s.n AND b.t = a.t + h.lag
GROUP BY h.lag, s.den, s.n
