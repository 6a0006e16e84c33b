SELECT month, category, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       sum(quantity * cost::DECIMAL(20, 2)) AS cost_of_goods,
       revenue - cost_of_goods AS margin, margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM ({priced_sales}) JOIN products USING (product_id) WHERE price IS NOT NULL AND cost IS NOT NULL
GROUP BY month, category
