WITH sales AS ({priced_sales}),
quarters AS (SELECT DISTINCT (date_trunc('quarter', transaction_date) + INTERVAL 3 MONTH)::DATE - 1 AS grp FROM sales),
measures AS (
    SELECT grp, customer_id, grp - max(transaction_date) AS recency,
           count(DISTINCT transaction_id) AS frequency, coalesce(sum(amount), 0) AS monetary
    FROM sales JOIN quarters ON transaction_date <= grp WHERE customer_id IS NOT NULL GROUP BY grp, customer_id
)
SELECT grp AS quarter_end, rfm_score, count(*) AS customers FROM ({scored_groups}) GROUP BY ALL
