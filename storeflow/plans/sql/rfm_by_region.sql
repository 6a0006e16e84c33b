WITH measures AS (SELECT region AS grp, m.* FROM ({customer_measures}) m JOIN customers USING (customer_id))
SELECT customer_id, grp AS region, recency, frequency, monetary::DOUBLE AS monetary, rfm_score FROM ({scored_groups})
