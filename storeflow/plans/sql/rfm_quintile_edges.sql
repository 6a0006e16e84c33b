WITH measures AS ({customer_measures}),
sorted AS (
    SELECT measure, count(*) - 1 AS top, list(x ORDER BY x) AS xs
    FROM (
        SELECT unnest(['recency', 'frequency', 'monetary']) AS measure, unnest([recency, frequency, monetary]) AS x
        FROM measures
    ) GROUP BY measure
), edges AS (
    SELECT measure, k,
           xs[top * k // 5 + 1] * (5 - top * k % 5) + xs[least(top * k // 5 + 1, top) + 1] * (top * k % 5) AS fifths
    FROM (SELECT *, unnest(range(6)) AS k FROM sorted)
)
SELECT measure, k::INT AS edge_no, fifths::DOUBLE / 5 AS edge,
       coalesce(fifths = lag(fifths) OVER (PARTITION BY measure ORDER BY k), false) AS repeated
FROM edges
