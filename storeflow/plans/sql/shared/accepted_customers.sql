-- The delivered customers that a merge takes.
SELECT * FROM (SELECT DISTINCT * FROM customers_staging)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND customer_id IS NOT NULL AND {customers_text_fits}
