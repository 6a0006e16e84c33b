SELECT store_id, coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS method,
       count(*) AS row_count, count(DISTINCT transaction_id) AS orders, coalesce(sum(gross_amount), 0) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS row_share
FROM pos_transactions SEMI JOIN stores USING (store_id) GROUP BY store_id, method
