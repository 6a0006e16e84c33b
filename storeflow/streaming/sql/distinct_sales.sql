SELECT DISTINCT * EXCLUDE (arrival_id, received_at) FROM transaction_feed
