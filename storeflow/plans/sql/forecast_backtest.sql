SELECT store_id, month, revenue::DOUBLE AS actual,
       regr_intercept(revenue, t) OVER earlier + regr_slope(revenue, t) OVER earlier * t AS linear_forecast,
       avg(revenue) OVER (PARTITION BY store_id ORDER BY t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS naive_forecast,
       abs(linear_forecast - actual) AS linear_error, abs(naive_forecast - actual) AS naive_error
FROM ({numbered_store_months})
WINDOW earlier AS (PARTITION BY store_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY t >= 6
