SELECT customer_id, frequency, CAST(row_number() OVER (ORDER BY frequency, customer_id) AS BIGINT) AS freq_rank FROM rfm_b
