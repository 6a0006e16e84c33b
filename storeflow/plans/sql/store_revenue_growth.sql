WITH months AS (
    SELECT store_id, date_trunc('month', transaction_date)::DATE AS month, coalesce(sum(gross_amount), 0) AS revenue
    FROM pos_transactions WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT m.store_id, m.month, m.revenue,
       CASE WHEN a.revenue > 0 THEN (m.revenue - a.revenue)::DOUBLE / a.revenue::DOUBLE END AS month_growth,
       CASE WHEN b.revenue > 0 THEN (m.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS year_growth,
       sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.month) ORDER BY m.month) AS year_to_date
FROM months m
LEFT JOIN months a ON a.store_id = m.store_id AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.store_id = m.store_id AND b.month = m.month - INTERVAL 12 MONTH
