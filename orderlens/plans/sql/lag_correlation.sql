SELECT CAST(count(*) AS BIGINT) AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(revenue) > 0 AND stddev_samp(lag_7) > 0
            THEN covar_samp(revenue, lag_7) / (stddev_samp(revenue) * stddev_samp(lag_7)) END AS r
FROM feat_all WHERE lag_7 IS NOT NULL
