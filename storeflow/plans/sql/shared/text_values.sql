-- The length and limit of every delivered text value.
SELECT * FROM (
    SELECT 'customers_staging', customer_id, 'customer_name', length(customer_name)::INT, 100 FROM customers_staging
    UNION ALL
    SELECT 'customers_staging', customer_id, 'gender', length(gender)::INT, 1 FROM customers_staging
    UNION ALL
    SELECT 'customers_staging', customer_id, 'city', length(city)::INT, 100 FROM customers_staging
    UNION ALL
    SELECT 'customers_staging', customer_id, 'state', length(state)::INT, 100 FROM customers_staging
    UNION ALL
    SELECT 'customers_staging', customer_id, 'region', length(region)::INT, 50 FROM customers_staging
    UNION ALL
    SELECT 'customers_staging', customer_id, 'segment', length(segment)::INT, 20 FROM customers_staging
    UNION ALL
    SELECT 'products_staging', product_id, 'category', length(category)::INT, 100 FROM products_staging
    UNION ALL
    SELECT 'products_staging', product_id, 'subcategory', length(subcategory)::INT, 100 FROM products_staging
    UNION ALL
    SELECT 'products_staging', product_id, 'product_name', length(product_name)::INT, 150 FROM products_staging
    UNION ALL
    SELECT 'stores_staging', store_id, 'store_name', length(store_name)::INT, 100 FROM stores_staging
    UNION ALL
    SELECT 'stores_staging', store_id, 'city', length(city)::INT, 100 FROM stores_staging
    UNION ALL
    SELECT 'stores_staging', store_id, 'state', length(state)::INT, 100 FROM stores_staging
    UNION ALL
    SELECT 'stores_staging', store_id, 'region', length(region)::INT, 50 FROM stores_staging
    UNION ALL
    SELECT 'pos_transactions', transaction_id, 'payment_method', length(payment_method)::INT, 50 FROM pos_transactions
) AS lengths(table_name, key_value, column_name, value_length, max_length)
