SELECT d.product_id, count(DISTINCT date) AS tracked_days, count(DISTINCT date) FILTER (closing_stock < 10) AS low_days,
       low_days / tracked_days AS low_rate, coalesce(sum(gross_amount), 0) AS tracked_revenue,
       coalesce(sum(gross_amount) FILTER (closing_stock < 10), 0) AS low_revenue
FROM (SELECT * FROM ({usable_days}) SEMI JOIN products USING (product_id) WHERE closing_stock IS NOT NULL) d
LEFT JOIN pos_transactions s ON s.product_id = d.product_id AND s.transaction_date = d.date
GROUP BY d.product_id HAVING low_days > 0 ORDER BY low_revenue DESC, d.product_id
