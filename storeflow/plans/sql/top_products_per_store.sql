SELECT store_id, row_number() OVER best::INT AS position,
       product_id, product_name, category, sum(gross_amount) AS revenue
FROM pos_transactions JOIN products USING (product_id) SEMI JOIN stores USING (store_id)
GROUP BY store_id, product_id, product_name, category
WINDOW best AS (PARTITION BY store_id ORDER BY sum(gross_amount) DESC NULLS LAST, product_id)
QUALIFY position <= 10
