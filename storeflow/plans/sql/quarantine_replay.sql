WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions FROM (SELECT DISTINCT * FROM pos_transactions)
)
SELECT * EXCLUDE (versions),
       CASE WHEN transaction_id IS NULL THEN 'null_key'
            WHEN versions > 1 THEN 'conflicting_key'
            WHEN transaction_date IS NULL OR customer_id IS NULL OR store_id IS NULL OR product_id IS NULL
                THEN 'missing_value'
            WHEN length(payment_method) > 50 THEN 'too_long'
            WHEN customer_id IN (SELECT customer_id FROM ({upsert_customers}))
                AND store_id IN (SELECT store_id FROM ({upsert_stores}))
                AND product_id IN (SELECT product_id FROM ({upsert_products})) THEN 'admitted'
            ELSE 'still_orphan' END AS outcome
FROM sales ANTI JOIN ({reload_transactions}) USING (transaction_id)
