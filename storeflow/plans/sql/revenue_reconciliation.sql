WITH sales AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, gross_amount,
           coalesce(quantity > 0 AND discount_pct BETWEEN 0 AND 0.9, false) AS clean,
           CASE WHEN clean THEN ({amount})::DECIMAL(38, 2) END AS amount
    FROM pos_transactions LEFT JOIN products USING (product_id) WHERE transaction_date IS NOT NULL
)
SELECT month, coalesce(sum(gross_amount), 0) AS charged, coalesce(sum(gross_amount) FILTER (NOT clean), 0) AS dropped,
       coalesce(sum(gross_amount) FILTER (clean AND amount IS NULL), 0) AS unpriced,
       coalesce(sum(amount), 0) AS repriced,
       repriced - (charged - dropped - unpriced) AS price_gap,
       count(*) FILTER (amount <> gross_amount) AS differing_rows
FROM sales GROUP BY month
