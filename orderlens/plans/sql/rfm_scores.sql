SELECT customer_id, recency, frequency, monetary, R_score, F_score, M_score, CAST(R_score + F_score + M_score AS INTEGER) AS RFM_total
FROM rfm_s
