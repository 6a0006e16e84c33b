SELECT 'revenue_by_month' AS report, count(*) AS row_count, sum(revenue)::DECIMAL(38, 2) AS total
FROM ({revenue_by_month})
UNION ALL
SELECT 'top_products' AS report, count(*) AS row_count, sum(revenue)::DECIMAL(38, 2) AS total FROM ({top_products})
UNION ALL
SELECT 'customer_segments' AS report, count(*) AS row_count, sum(total_spend)::DECIMAL(38, 2) AS total
FROM ({customer_segments})
UNION ALL
SELECT 'stockouts' AS report, count(*) AS row_count, sum(closing_stock)::DECIMAL(38, 2) AS total FROM ({stockouts})
UNION ALL
SELECT 'store_kpis' AS report, count(*) AS row_count, sum(revenue)::DECIMAL(38, 2) AS total FROM ({store_kpis})
