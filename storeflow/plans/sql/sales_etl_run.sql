SELECT 'clean_transactions' AS dataset, count(*) AS row_count, coalesce(sum(amount::DECIMAL(38, 2)), 0)::DOUBLE AS total
FROM ({clean_transactions})
UNION ALL
SELECT 'kpis_monthly', count(*), coalesce(sum(revenue), 0)::DOUBLE FROM ({numbered_months})
UNION ALL
SELECT 'rfm_scores', count(*), coalesce(sum(monetary), 0)::DOUBLE FROM ({customer_measures})
UNION ALL
SELECT 'forecast_next_month', count(*), coalesce(sum(forecast_revenue), 0) FROM ({forecast_next_month})
