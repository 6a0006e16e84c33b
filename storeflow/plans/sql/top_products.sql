SELECT product_id, product_name, category, sum(gross_amount) AS revenue
FROM pos_transactions JOIN products USING (product_id)
GROUP BY ALL ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
