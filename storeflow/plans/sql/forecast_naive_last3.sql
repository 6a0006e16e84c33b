SELECT {month_after} AS forecast_month, 'naive_mean_last3' AS method, round(avg(revenue), 2) AS forecast_revenue
FROM ({numbered_months}) WHERE t >= n - 3 HAVING count(*) > 0
