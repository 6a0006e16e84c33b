SELECT date_trunc('month', transaction_date)::DATE AS month, sum(gross_amount) AS revenue
FROM pos_transactions GROUP BY month ORDER BY month NULLS FIRST
