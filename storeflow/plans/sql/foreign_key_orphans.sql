WITH orphans AS (
    SELECT 'pos_transactions' AS table_name, 'customer_id' AS column_name, customer_id AS key_value,
           transaction_date AS date, customer_id IN (SELECT customer_id FROM customers_staging) AS staged
    FROM pos_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'pos_transactions', 'store_id', store_id,
           transaction_date, store_id IN (SELECT store_id FROM stores_staging)
    FROM pos_transactions ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'pos_transactions', 'product_id', product_id,
           transaction_date, product_id IN (SELECT product_id FROM products_staging)
    FROM pos_transactions ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'inventory', 'product_id', product_id,
           date, product_id IN (SELECT product_id FROM products_staging)
    FROM inventory ANTI JOIN products USING (product_id)
)
SELECT table_name, column_name, key_value, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       coalesce(bool_or(staged), false) AS staged
FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
