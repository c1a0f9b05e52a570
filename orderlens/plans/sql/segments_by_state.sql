SELECT c.customer_state, s.segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CAST(s.monetary AS DECIMAL(38,2))) AS DOUBLE) AS monetary
FROM rfm_seg s LEFT JOIN customers c USING (customer_id)
GROUP BY 1, 2
