SELECT 'customers_staging' AS table_name, customer_id AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM customers_staging t GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'products_staging' AS table_name, product_id AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM products_staging t GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'stores_staging' AS table_name, store_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM stores_staging t GROUP BY store_id HAVING count(*) > 1 OR store_id IS NULL
UNION ALL
SELECT 'pos_transactions' AS table_name, transaction_id AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM pos_transactions t GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL
