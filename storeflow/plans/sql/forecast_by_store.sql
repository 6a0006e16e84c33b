SELECT store_id, count(*)::INT AS months, {month_after} AS forecast_month, {method} AS method,
       {next_revenue} AS forecast_revenue
FROM ({numbered_store_months}) GROUP BY store_id
