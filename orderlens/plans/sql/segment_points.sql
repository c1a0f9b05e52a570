SELECT customer_id, segment, recency, monetary FROM rfm_seg
