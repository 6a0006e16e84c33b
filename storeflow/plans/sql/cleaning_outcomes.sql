SELECT date_trunc('month', transaction_date)::DATE AS month,
       CASE WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN discount_pct IS NULL THEN 'null_discount'
            WHEN discount_pct < 0 OR discount_pct > 0.9 THEN 'discount_out_of_range'
            WHEN price IS NULL THEN 'kept_unpriced' ELSE 'kept' END AS outcome,
       count(*) AS row_count, coalesce(sum(s.gross_amount), 0) AS gross_amount
FROM pos_transactions s LEFT JOIN products USING (product_id) GROUP BY month, outcome
