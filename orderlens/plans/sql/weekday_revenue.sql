SELECT dayofweek, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][dayofweek + 1] AS day_name,
       CAST(sum(payment_value) AS DOUBLE) AS revenue
FROM master GROUP BY dayofweek
