-- The last version received of each sale in the feed.
SELECT * EXCLUDE (arrival_id, received_at) FROM transaction_feed WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, arrival_id DESC) = 1
