WITH accepted AS ({accepted_products})
SELECT * FROM products ANTI JOIN accepted USING (product_id)
UNION ALL SELECT * FROM accepted
