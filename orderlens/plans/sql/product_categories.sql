SELECT product_id, product_category_name, category_en FROM prod
