-- The chain's n months of repriced revenue, numbered t from 0.
SELECT month, coalesce(sum(amount), 0) AS revenue, row_number() OVER (ORDER BY month) - 1 AS t, count(*) OVER () AS n
FROM ({priced_sales}) GROUP BY month
