SELECT product_id, date, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
       CASE WHEN product_id IS NULL OR date IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'copies'
            ELSE 'conflict' END AS problem
FROM inventory t GROUP BY product_id, date HAVING count(*) > 1 OR product_id IS NULL OR date IS NULL
