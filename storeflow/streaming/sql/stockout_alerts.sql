SELECT product_id, product_name, date, closing_stock
FROM inventory JOIN products USING (product_id) WHERE date IS NOT NULL AND closing_stock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC, closing_stock) = 1 AND closing_stock < 10
