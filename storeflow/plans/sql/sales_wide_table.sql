SELECT transaction_id, transaction_date, date_trunc('month', transaction_date)::DATE AS month,
       customer_id, customer_name, c.segment AS customer_segment, c.region AS customer_region,
       store_id, store_name, s.region AS store_region, product_id, product_name, category, quantity, discount_pct,
       gross_amount
FROM pos_transactions
LEFT JOIN customers c USING (customer_id) LEFT JOIN stores s USING (store_id) LEFT JOIN products USING (product_id)
