-- Each customer's recency, frequency and monetary value.
WITH priced AS ({priced_sales})
SELECT customer_id, max(transaction_date) AS last_date,
       ((SELECT max(transaction_date) FROM priced) - max(transaction_date))::INT AS recency,
       count(DISTINCT transaction_id) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM priced WHERE customer_id IS NOT NULL GROUP BY customer_id
