WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM customers
    UNION ALL
    SELECT * EXCLUDE (arrival_id, received_at), received_at FROM customer_feed
    WHERE customer_id IS NOT NULL AND {customers_text_fits}
    QUALIFY row_number() OVER (PARTITION BY customer_id, received_at ORDER BY arrival_id DESC) = 1
), described AS (
    SELECT *, (customer_name, gender, age, city, state, region, signup_date, segment) AS attributes FROM states
), changed AS (
    SELECT * FROM described
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT * EXCLUDE (valid_from, attributes), (row_number() OVER life)::INT AS version, valid_from,
       lead(valid_from) OVER life AS valid_to
FROM changed WINDOW life AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
