WITH days AS ({usable_days})
SELECT d.product_id, d.date, d.closing_stock - (d.opening_stock::BIGINT + d.purchased - d.sold) AS balance_gap,
       d.opening_stock::BIGINT - b.closing_stock AS carry_gap
FROM days d LEFT JOIN days b ON b.product_id = d.product_id AND b.date = d.date - 1
WHERE balance_gap <> 0 OR carry_gap <> 0
