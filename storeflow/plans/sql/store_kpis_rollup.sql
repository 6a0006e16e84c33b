SELECT month,
       CASE grouping(region, state, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'state' WHEN 3 THEN 'region'
            ELSE 'chain' END AS level,
       region, state, store_id, count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(gross_amount), 0) AS revenue
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM pos_transactions JOIN stores USING (store_id))
WHERE month IS NOT NULL GROUP BY month, ROLLUP (region, state, store_id)
