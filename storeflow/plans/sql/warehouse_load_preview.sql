WITH {loaded_tables},
judged AS (
    SELECT 'customers' AS table_name, copies, customer_id::VARCHAR AS key,
           CASE WHEN length(customer_name) > 100 THEN 'too_long_customer_name'
                WHEN length(gender) > 1 THEN 'too_long_gender'
                WHEN length(city) > 100 THEN 'too_long_city'
                WHEN length(state) > 100 THEN 'too_long_state'
                WHEN length(region) > 50 THEN 'too_long_region'
                WHEN length(segment) > 20 THEN 'too_long_segment' END AS fault
    FROM (SELECT *, count(*) AS copies FROM customers_staging GROUP BY ALL)
    UNION ALL
    SELECT 'products', copies, product_id::VARCHAR,
           CASE WHEN length(category) > 100 THEN 'too_long_category'
                WHEN length(subcategory) > 100 THEN 'too_long_subcategory'
                WHEN length(product_name) > 150 THEN 'too_long_product_name' END
    FROM (SELECT *, count(*) AS copies FROM products_staging GROUP BY ALL)
    UNION ALL
    SELECT 'stores', copies, store_id::VARCHAR,
           CASE WHEN length(store_name) > 100 THEN 'too_long_store_name'
                WHEN length(city) > 100 THEN 'too_long_city'
                WHEN length(state) > 100 THEN 'too_long_state'
                WHEN length(region) > 50 THEN 'too_long_region' END
    FROM (SELECT *, count(*) AS copies FROM stores_staging GROUP BY ALL)
    UNION ALL
    SELECT 'pos_transactions', copies, transaction_id::VARCHAR,
           CASE WHEN transaction_date IS NULL THEN 'missing_transaction_date'
                WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN store_id IS NULL THEN 'missing_store_id'
                WHEN product_id IS NULL THEN 'missing_product_id'
                WHEN length(payment_method) > 50 THEN 'too_long_payment_method'
                WHEN customer_id NOT IN (SELECT customer_id FROM known_customers) THEN 'unknown_customer_id'
                WHEN store_id NOT IN (SELECT store_id FROM known_stores) THEN 'unknown_store_id'
                WHEN product_id NOT IN (SELECT product_id FROM known_products) THEN 'unknown_product_id' END
    FROM (SELECT *, count(*) AS copies FROM pos_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'inventory', copies, product_id || ' ' || date,
           CASE WHEN product_id NOT IN (SELECT product_id FROM known_products) THEN 'unknown_product_id' END
    FROM (SELECT *, count(*) AS copies FROM inventory GROUP BY ALL)
), explained AS (
    SELECT *, CASE WHEN key IS NULL THEN 'null_key'
                   WHEN count(*) OVER (PARTITION BY table_name, key) > 1 THEN 'conflicting_key'
                   ELSE fault END AS reason
    FROM judged
)
SELECT table_name, reason, count(*) AS distinct_rows, sum(copies)::BIGINT AS row_count
FROM explained WHERE reason IS NOT NULL GROUP BY table_name, reason
