WITH spend AS (
    SELECT year(transaction_date) AS grp, customer_id, sum(gross_amount) AS total_spend
    FROM pos_transactions SEMI JOIN customers USING (customer_id) WHERE transaction_date IS NOT NULL GROUP BY ALL
), classed AS ({segmented_groups})
SELECT coalesce(b.grp, a.grp + 1)::INT AS year, coalesce(a.segment, 'None') AS from_segment,
       coalesce(b.segment, 'None') AS to_segment, count(*) AS customers
FROM classed a FULL JOIN classed b ON a.customer_id = b.customer_id AND a.grp + 1 = b.grp
WHERE coalesce(b.grp, a.grp + 1) BETWEEN (SELECT min(grp) + 1 FROM spend) AND (SELECT max(grp) FROM spend)
GROUP BY ALL
