WITH winners AS ({feed_winners})
SELECT * FROM pos_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL SELECT * FROM winners
