SELECT * FROM ({usable_days}) SEMI JOIN products USING (product_id)
