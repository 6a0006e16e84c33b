WITH accepted AS ({accepted_stores})
SELECT * FROM stores ANTI JOIN accepted USING (store_id)
UNION ALL SELECT * FROM accepted
