-- Each store's n months of repriced revenue, numbered t from 0.
SELECT store_id, month, coalesce(sum(amount), 0) AS revenue,
       row_number() OVER (PARTITION BY store_id ORDER BY month) - 1 AS t, count(*) OVER (PARTITION BY store_id) AS n
FROM ({priced_sales}) WHERE store_id IS NOT NULL GROUP BY store_id, month
