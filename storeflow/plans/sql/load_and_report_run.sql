WITH {loaded_tables}
SELECT store_id, store_name, city, region, count(*) AS orders, sum(gross_amount) AS revenue,
       avg(discount_pct) AS avg_discount
FROM loaded_sales JOIN known_stores USING (store_id) GROUP BY ALL
