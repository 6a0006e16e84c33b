SELECT transaction_id, transaction_date, store_id, product_id, gross_amount,
       amount::DECIMAL(38, 2) AS list_amount, gross_amount - list_amount AS overcharge
FROM ({clean_transactions})
WHERE list_amount > 0 AND (gross_amount >= 5 * list_amount OR 5 * gross_amount <= list_amount)
