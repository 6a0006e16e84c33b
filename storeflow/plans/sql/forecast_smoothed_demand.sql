WITH RECURSIVE sales AS ({priced_sales}),
weekly AS (
    SELECT product_id, ((SELECT max(transaction_date) FROM sales) - transaction_date) // 7 AS age,
           sum(quantity)::DOUBLE AS units
    FROM sales SEMI JOIN products USING (product_id) GROUP BY ALL
), state AS (
    SELECT product_id, max(age) AS age, 1 AS weeks, arg_max(units, age) AS level, 0::DOUBLE AS trend FROM weekly
    GROUP BY product_id
    UNION ALL
    SELECT s.product_id, s.age - 1, s.weeks + 1, 0.3 * coalesce(w.units, 0) + 0.7 * (s.level + s.trend) AS next_level,
           0.1 * (next_level - s.level) + 0.9 * s.trend
    FROM state s LEFT JOIN weekly w ON w.product_id = s.product_id AND w.age = s.age - 1 WHERE s.age > 0
)
SELECT product_id, weeks, level, trend, greatest(level + trend, 0) AS forecast_units FROM state WHERE age = 0
