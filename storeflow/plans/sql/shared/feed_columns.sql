-- The columns of each CSV feed, with their place, type and limit.
SELECT * FROM (VALUES
    ('customers', 1, 'customer_id', 'BIGINT', NULL),
    ('customers', 2, 'customer_name', 'VARCHAR', 100),
    ('customers', 3, 'gender', 'VARCHAR', 1),
    ('customers', 4, 'age', 'INT', NULL),
    ('customers', 5, 'city', 'VARCHAR', 100),
    ('customers', 6, 'state', 'VARCHAR', 100),
    ('customers', 7, 'region', 'VARCHAR', 50),
    ('customers', 8, 'signup_date', 'DATE', NULL),
    ('customers', 9, 'segment', 'VARCHAR', 20),
    ('products', 1, 'product_id', 'BIGINT', NULL),
    ('products', 2, 'category', 'VARCHAR', 100),
    ('products', 3, 'subcategory', 'VARCHAR', 100),
    ('products', 4, 'product_name', 'VARCHAR', 150),
    ('products', 5, 'cost', 'DECIMAL(10, 2)', NULL),
    ('products', 6, 'price', 'DECIMAL(10, 2)', NULL),
    ('stores', 1, 'store_id', 'BIGINT', NULL),
    ('stores', 2, 'store_name', 'VARCHAR', 100),
    ('stores', 3, 'city', 'VARCHAR', 100),
    ('stores', 4, 'state', 'VARCHAR', 100),
    ('stores', 5, 'region', 'VARCHAR', 50),
    ('transactions', 1, 'transaction_id', 'BIGINT', NULL),
    ('transactions', 2, 'transaction_date', 'DATE', NULL),
    ('transactions', 3, 'customer_id', 'BIGINT', NULL),
    ('transactions', 4, 'store_id', 'BIGINT', NULL),
    ('transactions', 5, 'product_id', 'BIGINT', NULL),
    ('transactions', 6, 'quantity', 'INT', NULL),
    ('transactions', 7, 'discount_pct', 'DECIMAL(5, 2)', NULL),
    ('transactions', 8, 'payment_method', 'VARCHAR', 50),
    ('transactions', 9, 'gross_amount', 'DECIMAL(12, 2)', NULL),
    ('inventory', 1, 'product_id', 'BIGINT', NULL),
    ('inventory', 2, 'date', 'DATE', NULL),
    ('inventory', 3, 'opening_stock', 'INT', NULL),
    ('inventory', 4, 'purchased', 'INT', NULL),
    ('inventory', 5, 'sold', 'INT', NULL),
    ('inventory', 6, 'closing_stock', 'INT', NULL)
) AS declared(feed, place, column_name, kind, max_length)
