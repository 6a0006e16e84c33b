SELECT product_id, count(*) AS sale_rows, regr_slope(quantity, discount_pct) AS slope,
       regr_intercept(quantity, discount_pct) AS intercept,
       CASE WHEN count(DISTINCT quantity) > 1 THEN regr_r2(quantity, discount_pct) END AS r_squared
FROM ({valid_sales}) SEMI JOIN products USING (product_id) GROUP BY product_id HAVING count(DISTINCT discount_pct) > 1
