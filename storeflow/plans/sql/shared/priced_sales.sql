-- The dated, valid sales with their month and amount.
SELECT s.*, date_trunc('month', transaction_date)::DATE AS month, ({amount})::DECIMAL(38, 2) AS amount
FROM ({valid_sales}) s LEFT JOIN products USING (product_id)
WHERE transaction_date IS NOT NULL
