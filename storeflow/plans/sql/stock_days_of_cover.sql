WITH days AS ({usable_days}),
latest AS (
    SELECT product_id, max(date) AS as_of, arg_max(closing_stock, date) AS stock FROM days
    WHERE closing_stock IS NOT NULL GROUP BY ALL
)
SELECT product_id, as_of, stock AS closing_stock, stock * cost::DECIMAL(20, 2) AS stock_value, avg(sold) AS daily_sold,
       CASE WHEN avg(sold) > 0 THEN greatest(stock, 0) / avg(sold) END AS days_of_cover
FROM latest JOIN products USING (product_id) JOIN days USING (product_id)
WHERE date BETWEEN as_of - 27 AND as_of GROUP BY product_id, as_of, stock, cost
