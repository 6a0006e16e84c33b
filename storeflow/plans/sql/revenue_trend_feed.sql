WITH months AS ({numbered_months})
SELECT month, 'Historical' AS kind, revenue::DOUBLE AS revenue, t = n - 1 AS is_last_actual FROM months
UNION ALL
SELECT (max(month) + INTERVAL 1 MONTH)::DATE, 'Forecast', round({next_revenue}, 2), false FROM months
HAVING count(*) > 0
ORDER BY month
