SELECT store_id, store_name, city, region,
       count(DISTINCT transaction_id) AS orders, sum(gross_amount) AS revenue, avg(discount_pct) AS avg_discount
FROM pos_transactions JOIN stores USING (store_id)
GROUP BY ALL ORDER BY revenue DESC NULLS LAST, store_id
