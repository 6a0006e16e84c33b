-- The delivered stores that a merge takes.
SELECT * FROM (SELECT DISTINCT * FROM stores_staging)
QUALIFY count(*) OVER (PARTITION BY store_id) = 1 AND store_id IS NOT NULL AND {stores_text_fits}
