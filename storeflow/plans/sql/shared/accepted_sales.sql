-- Checks the ids against known_customers, known_stores and known_products.
SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT * FROM pos_transactions) QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
)
SEMI JOIN known_customers USING (customer_id)
SEMI JOIN known_stores USING (store_id)
SEMI JOIN known_products USING (product_id)
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL AND coalesce(length(payment_method), 0) <= 50
