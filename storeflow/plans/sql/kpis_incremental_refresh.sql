WITH winners AS ({feed_winners}),
touched AS (
    SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS month
    FROM (FROM winners UNION ALL FROM pos_transactions SEMI JOIN winners USING (transaction_id))
), priced AS (
    SELECT s.*, date_trunc('month', transaction_date)::DATE AS month, ({amount})::DECIMAL(38, 2) AS amount
    FROM ({merge_transaction_feed}) s LEFT JOIN products USING (product_id)
    WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 0.9 AND transaction_date IS NOT NULL
)
SELECT month, {kpi_figures}, coalesce(month IN (FROM touched), false) AS refreshed
FROM priced GROUP BY month
