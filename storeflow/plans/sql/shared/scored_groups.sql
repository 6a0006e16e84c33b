-- Scores the rows of `measures` within each value of its column `grp`.
WITH sorted AS (
    SELECT grp, count(*) AS n, list(recency ORDER BY recency) AS recencies, list(monetary ORDER BY monetary) AS sums
    FROM measures GROUP BY grp
), cuts AS (
    SELECT grp, [(n - 1) * k // 5 FOR k IN [1, 2, 3, 4]] AS places,
           [recencies[p + 1] FOR p IN places] AS recency_cuts, [sums[p + 1] FOR p IN places] AS monetary_cuts
    FROM sorted
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY frequency, customer_id) - 1 AS place FROM measures
)
SELECT ranked.*,
       (5 - len([c FOR c IN recency_cuts IF c < recency]))::INT AS r,
       (1 + len([p FOR p IN places IF p < place]))::INT AS f,
       (1 + len([c FOR c IN monetary_cuts IF c < monetary]))::INT AS m,
       100 * r + 10 * f + m AS rfm_score
FROM ranked JOIN cuts ON ranked.grp IS NOT DISTINCT FROM cuts.grp
