-- The sales that cleaning keeps.
SELECT * FROM pos_transactions WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 0.9
