SELECT CAST(row_number() OVER (ORDER BY m, segment) AS INTEGER) AS rank, segment, CAST(m AS DOUBLE) AS monetary
FROM (SELECT segment, sum(CAST(monetary AS DECIMAL(38,2))) AS m FROM rfm_seg GROUP BY segment)
