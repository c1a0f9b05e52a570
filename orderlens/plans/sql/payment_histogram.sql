SELECT * FROM (
  WITH x AS (SELECT CAST(payment_value AS DOUBLE) AS x FROM master WHERE payment_value IS NOT NULL),
  st AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM x
  ),
  b AS (
    SELECT CAST(range AS INTEGER) AS bin, st.lo0 + range * ((st.hi0 - st.lo0) / 60) AS lo,
           st.lo0 + (range + 1) * ((st.hi0 - st.lo0) / 60) AS hi
    FROM range(0, 60), st
  )
  SELECT b.bin, b.lo, b.hi,
         CAST((SELECT count(*) FROM x WHERE x.x >= b.lo AND (x.x < b.hi OR b.bin = 60 - 1)) AS BIGINT) AS n
  FROM b
)
