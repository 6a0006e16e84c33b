WITH measures AS (SELECT 0 AS grp, * FROM ({customer_measures}))
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, r, f, m, rfm_score FROM ({scored_groups})
