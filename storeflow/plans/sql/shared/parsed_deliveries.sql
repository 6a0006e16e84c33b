-- The five CSV feeds under the names of the typed deliveries, as a list for WITH.
lines AS MATERIALIZED ({lines_by_position}),
customers_staging AS (SELECT {typed_customers} FROM lines WHERE feed = 'customers' AND reason IS NULL),
products_staging AS (SELECT {typed_products} FROM lines WHERE feed = 'products' AND reason IS NULL),
stores_staging AS (SELECT {typed_stores} FROM lines WHERE feed = 'stores' AND reason IS NULL),
pos_transactions AS (SELECT {typed_transactions} FROM lines WHERE feed = 'transactions' AND reason IS NULL),
inventory AS (SELECT {typed_inventory} FROM lines WHERE feed = 'inventory' AND reason IS NULL)
