WITH {parsed_deliveries}, {loaded_tables}
SELECT report, id, date, name, amount::DECIMAL(38, 2) AS amount, segment, closing_stock, orders, avg_discount
FROM (
    SELECT 'revenue_by_month' AS report, date_trunc('month', transaction_date)::DATE AS date, sum(gross_amount) AS amount
    FROM loaded_sales GROUP BY 2
    UNION ALL BY NAME (
        SELECT 'top_products' AS report, product_id AS id, product_name AS name, sum(gross_amount) AS amount
        FROM loaded_sales JOIN known_products USING (product_id) GROUP BY 2, 3 ORDER BY 4 DESC NULLS LAST, 2 LIMIT 10
    )
    UNION ALL BY NAME (
        WITH spend AS (
            SELECT 0 AS grp, customer_id, customer_name, sum(gross_amount) AS total_spend
            FROM loaded_sales JOIN known_customers USING (customer_id) GROUP BY ALL
        )
        SELECT 'customer_segments' AS report, customer_id AS id, customer_name AS name, total_spend AS amount, segment
        FROM ({segmented_groups})
    )
    UNION ALL BY NAME
    SELECT 'stockouts' AS report, product_id AS id, product_name AS name, date, closing_stock
    FROM loaded_inventory JOIN known_products USING (product_id) WHERE closing_stock < 10
    UNION ALL BY NAME
    SELECT 'store_kpis' AS report, store_id AS id, store_name AS name, sum(gross_amount) AS amount,
           count(*) AS orders, avg(discount_pct) AS avg_discount
    FROM loaded_sales JOIN known_stores USING (store_id) GROUP BY 2, 3
)
