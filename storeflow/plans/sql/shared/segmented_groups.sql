-- Segments the rows of `spend` within each value of its column `grp`. Bounds are kept times 100.
WITH sorted AS (
    SELECT grp, count(*) - 1 AS top, list(total_spend ORDER BY total_spend) AS sums
    FROM spend WHERE total_spend IS NOT NULL GROUP BY grp
), bounds AS (
    SELECT grp, [sums[top * p // 100 + 1] * (100 - top * p % 100)
                 + sums[least(top * p // 100 + 1, top) + 1] * (top * p % 100)
                 FOR p IN [33, 66]] AS bound
    FROM sorted
)
SELECT spend.*, CASE WHEN total_spend * 100 >= bound[2] THEN 'High'
                     WHEN total_spend * 100 >= bound[1] THEN 'Medium' ELSE 'Low' END AS segment
FROM spend LEFT JOIN bounds USING (grp)
