WITH known_customers AS (FROM customers), known_stores AS (FROM stores), known_products AS (FROM products)
SELECT * FROM ({accepted_sales})
