WITH days AS (SELECT *, max(date) OVER (PARTITION BY product_id) AS last_date FROM ({usable_days})),
low AS (
    SELECT *, (date - lag(date) OVER (PARTITION BY product_id ORDER BY date) IS DISTINCT FROM 1)::INT AS starts
    FROM days SEMI JOIN products USING (product_id) WHERE closing_stock < 10
)
SELECT product_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
       min(closing_stock) AS lowest_stock, max(date) = max(last_date) AS ongoing
FROM (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY date) AS episode FROM low)
GROUP BY product_id, episode
