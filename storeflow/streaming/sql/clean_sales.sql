SELECT f.* EXCLUDE (received_at), price::DOUBLE AS unit_price, {amount} AS amount
FROM transaction_feed f LEFT JOIN products USING (product_id) WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 0.9
