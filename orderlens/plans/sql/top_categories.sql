SELECT CAST(row_number() OVER (ORDER BY rev DESC, category_en) AS INTEGER) AS rank, category_en, CAST(rev AS DOUBLE) AS revenue
FROM (SELECT category_en, sum(payment_value) AS rev FROM master WHERE category_en IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 15
