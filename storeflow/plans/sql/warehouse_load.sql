WITH {loaded_tables},
figures(table_name, rows_read, rows_accepted, distinct_rows, rows_after) AS (
    SELECT 'customers', (SELECT count(*) FROM customers_staging), (SELECT count(*) FROM ({accepted_customers})),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_staging)), (SELECT count(*) FROM known_customers)
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products_staging), (SELECT count(*) FROM ({accepted_products})),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM products_staging)), (SELECT count(*) FROM known_products)
    UNION ALL
    SELECT 'stores', (SELECT count(*) FROM stores_staging), (SELECT count(*) FROM ({accepted_stores})),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM stores_staging)), (SELECT count(*) FROM known_stores)
    UNION ALL
    SELECT 'pos_transactions', (SELECT count(*) FROM pos_transactions), (SELECT count(*) FROM loaded_sales),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_transactions)), (SELECT count(*) FROM loaded_sales)
    UNION ALL
    SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM loaded_inventory),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)), (SELECT count(*) FROM loaded_inventory)
)
SELECT table_name, rows_read, rows_accepted, distinct_rows - rows_accepted AS rows_rejected, rows_after FROM figures
