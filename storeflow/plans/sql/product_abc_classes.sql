WITH ranked AS (
    SELECT product_id, row_number() OVER best AS position, revenue, sum(revenue) OVER best AS through,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(gross_amount) AS revenue FROM pos_transactions SEMI JOIN products USING (product_id)
        GROUP BY ALL)
    WHERE revenue > 0 WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, position, revenue, through::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (through - revenue) * 5 < total * 4 THEN 'A' WHEN (through - revenue) * 20 < total * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
