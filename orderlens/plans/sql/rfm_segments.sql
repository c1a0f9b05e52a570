SELECT * FROM rfm_seg
