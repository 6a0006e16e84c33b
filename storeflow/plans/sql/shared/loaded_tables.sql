-- The five tables after a full load, as a list for WITH.
known_customers AS ({upsert_customers}),
known_products AS ({upsert_products}),
known_stores AS ({upsert_stores}),
loaded_sales AS ({accepted_sales}),
loaded_inventory AS (SELECT * FROM ({usable_days}) SEMI JOIN known_products USING (product_id))
