WITH changes AS (
    SELECT product_id, p.price AS old_price, a.price AS new_price
    FROM ({accepted_products}) a LEFT JOIN products p USING (product_id) WHERE a.price IS DISTINCT FROM p.price
), sales AS (
    SELECT changes.*, quantity, [({amount})::DECIMAL(38, 2) FOR price IN [old_price, new_price]] AS amounts
    FROM changes LEFT JOIN ({valid_sales}) USING (product_id)
)
SELECT product_id, old_price, new_price, count(quantity) AS sale_rows, coalesce(sum(amounts[1]), 0) AS old_revenue,
       coalesce(sum(amounts[2]), 0) AS new_revenue, new_revenue - old_revenue AS revenue_change
FROM sales GROUP BY product_id, old_price, new_price
