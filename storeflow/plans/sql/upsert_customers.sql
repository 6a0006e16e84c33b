WITH accepted AS ({accepted_customers})
SELECT * FROM customers ANTI JOIN accepted USING (customer_id)
UNION ALL SELECT * FROM accepted
