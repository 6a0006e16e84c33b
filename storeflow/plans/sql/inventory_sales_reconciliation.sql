WITH days AS (SELECT *, true AS reported FROM ({usable_days})),
tills AS (
    SELECT product_id, transaction_date AS date, sum(quantity)::BIGINT AS units FROM pos_transactions
    WHERE quantity > 0 AND product_id IS NOT NULL
      AND transaction_date BETWEEN (SELECT min(date) FROM days) AND (SELECT max(date) FROM days)
    GROUP BY ALL
)
SELECT product_id, date, sold AS stock_units, coalesce(units, 0) AS till_units,
       CASE WHEN reported IS NULL THEN 'no_stock_row' WHEN sold IS NULL THEN 'sold_missing'
            ELSE 'mismatch' END AS status
FROM days FULL JOIN tills USING (product_id, date) WHERE sold IS DISTINCT FROM coalesce(units, 0)
