WITH sold AS (SELECT product_id, month, sum(quantity) AS units FROM ({priced_sales}) GROUP BY ALL),
calendar AS (
    SELECT product_id,
           unnest(generate_series(min(month), (SELECT max(month) FROM sold), INTERVAL 1 MONTH))::DATE AS month
    FROM sold SEMI JOIN products USING (product_id) GROUP BY product_id
), series AS (
    SELECT product_id, month, coalesce(units, 0) AS y,
           row_number() OVER (PARTITION BY product_id ORDER BY month) - 1 AS t,
           count(*) OVER (PARTITION BY product_id) AS n
    FROM calendar LEFT JOIN sold USING (product_id, month)
)
SELECT product_id, count(*)::INT AS months, {month_after} AS forecast_month, {method} AS method,
       greatest(0, CASE WHEN count(*) >= 6 THEN regr_intercept(y, t) + regr_slope(y, t) * count(*)
                        ELSE avg(y) FILTER (t >= n - 3) END) AS forecast_units
FROM series GROUP BY product_id
