SELECT CAST(count(*) AS BIGINT) AS rows, 25 AS n_columns, 19 AS n_features, min(date) AS first_date, max(date) AS last_date FROM fm
