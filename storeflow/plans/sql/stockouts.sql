SELECT date, product_id, product_name, closing_stock
FROM inventory JOIN products USING (product_id) WHERE closing_stock < 10
ORDER BY date DESC NULLS LAST, closing_stock, product_id
