SELECT store_id, transaction_date, count(*) AS orders, coalesce(sum(gross_amount), 0) AS revenue
FROM ({feed_winners}) WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY store_id, transaction_date
