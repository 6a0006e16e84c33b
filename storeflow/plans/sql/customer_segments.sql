WITH spend AS (
    SELECT 0 AS grp, customer_id, customer_name, sum(gross_amount) AS total_spend
    FROM customers JOIN pos_transactions USING (customer_id) GROUP BY ALL
)
SELECT customer_id, customer_name, total_spend, segment FROM ({segmented_groups})
ORDER BY total_spend DESC NULLS LAST, customer_id
