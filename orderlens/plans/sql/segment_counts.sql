SELECT CAST(row_number() OVER (ORDER BY customers DESC, segment) AS INTEGER) AS rank, segment, customers
FROM (SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM rfm_seg GROUP BY segment)
