-- The delivered products that a merge takes.
SELECT * FROM (SELECT DISTINCT * FROM products_staging)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND product_id IS NOT NULL AND {products_text_fits}
