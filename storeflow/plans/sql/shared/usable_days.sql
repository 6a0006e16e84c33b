-- One stock row per product and date whose rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM inventory WHERE product_id IS NOT NULL AND date IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY product_id, date) = 1
