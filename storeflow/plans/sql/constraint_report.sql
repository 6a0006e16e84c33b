WITH delivered AS (
    SELECT 'customers_staging' AS table_name, 'customer_id' AS key_name, customer_id::VARCHAR AS key,
           MAP {'customer_id': customer_id IS NULL} AS missing, NULL AS unknown
    FROM customers_staging
    UNION ALL
    SELECT 'products_staging', 'product_id', product_id::VARCHAR, MAP {'product_id': product_id IS NULL}, NULL
    FROM products_staging
    UNION ALL
    SELECT 'stores_staging', 'store_id', store_id::VARCHAR, MAP {'store_id': store_id IS NULL}, NULL
    FROM stores_staging
    UNION ALL
    SELECT 'pos_transactions', 'transaction_id', transaction_id::VARCHAR,
           MAP {'transaction_id': transaction_id IS NULL, 'transaction_date': transaction_date IS NULL,
                'customer_id': customer_id IS NULL, 'store_id': store_id IS NULL, 'product_id': product_id IS NULL},
           MAP {'customer_id': customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers),
                'store_id': store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores),
                'product_id': product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)}
    FROM pos_transactions
    UNION ALL
    SELECT 'inventory', 'product_id,date', product_id || ' ' || date,
           MAP {'product_id': product_id IS NULL, 'date': date IS NULL},
           MAP {'product_id': product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)}
    FROM inventory
), failures AS (
    SELECT table_name, 'not_null' AS check_name, unnest(map_keys(missing)) AS column_name,
           unnest(map_values(missing)) AS fails
    FROM delivered
    UNION ALL
    SELECT table_name, 'reference', unnest(map_keys(unknown)), unnest(map_values(unknown)) FROM delivered
    UNION ALL
    SELECT table_name, 'unique', key_name, count(key) OVER (PARTITION BY table_name, key) > 1 FROM delivered
    UNION ALL
    SELECT table_name, 'length', column_name, value_length > max_length FROM ({text_values})
), checks AS (
    SELECT table_name, check_name, unnest(column_names) AS column_name FROM (VALUES
        ('customers_staging', 'not_null', ['customer_id']),
        ('customers_staging', 'unique', ['customer_id']),
        ('customers_staging', 'length', ['customer_name', 'gender', 'city', 'state', 'region', 'segment']),
        ('products_staging', 'not_null', ['product_id']),
        ('products_staging', 'unique', ['product_id']),
        ('products_staging', 'length', ['category', 'subcategory', 'product_name']),
        ('stores_staging', 'not_null', ['store_id']),
        ('stores_staging', 'unique', ['store_id']),
        ('stores_staging', 'length', ['store_name', 'city', 'state', 'region']),
        ('pos_transactions', 'not_null', ['transaction_id', 'transaction_date']),
        ('pos_transactions', 'not_null', ['customer_id', 'store_id', 'product_id']),
        ('pos_transactions', 'unique', ['transaction_id']),
        ('pos_transactions', 'reference', ['customer_id', 'store_id', 'product_id']),
        ('pos_transactions', 'length', ['payment_method']),
        ('inventory', 'not_null', ['product_id', 'date']),
        ('inventory', 'unique', ['product_id,date']),
        ('inventory', 'reference', ['product_id'])
    ) AS declared(table_name, check_name, column_names)
)
SELECT table_name, check_name, column_name, count(*) FILTER (fails) AS violations,
       (SELECT count(*) FROM delivered WHERE delivered.table_name = checks.table_name) AS rows_checked
FROM checks LEFT JOIN failures USING (table_name, check_name, column_name)
GROUP BY table_name, check_name, column_name
