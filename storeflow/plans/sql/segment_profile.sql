SELECT c.segment AS stored_segment, coalesce(s.segment, 'None') AS spend_segment,
       count(*) AS customers, coalesce(sum(s.total_spend), 0) AS total_spend
FROM customers c LEFT JOIN ({customer_segments}) s USING (customer_id) GROUP BY stored_segment, spend_segment
