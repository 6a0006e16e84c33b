WITH winners AS (
    SELECT * EXCLUDE (arrival_id, received_at) FROM customer_feed
    WHERE customer_id IS NOT NULL AND {customers_text_fits}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, arrival_id DESC) = 1
)
SELECT * FROM customers ANTI JOIN winners USING (customer_id)
UNION ALL SELECT * FROM winners
