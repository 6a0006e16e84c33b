SELECT {month_after} AS forecast_month, {method} AS method, round({next_revenue}, 2) AS forecast_revenue
FROM ({numbered_months}) HAVING count(*) > 0
