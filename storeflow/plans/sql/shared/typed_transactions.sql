-- The `cells` of a line of the transactions feed, as typed columns.
try_cast(nullif(cells[1], '') AS BIGINT) AS transaction_id,
try_cast(nullif(cells[2], '') AS DATE) AS transaction_date,
try_cast(nullif(cells[3], '') AS BIGINT) AS customer_id,
try_cast(nullif(cells[4], '') AS BIGINT) AS store_id,
try_cast(nullif(cells[5], '') AS BIGINT) AS product_id,
try_cast(nullif(cells[6], '') AS INT) AS quantity,
try_cast(nullif(cells[7], '') AS DECIMAL(5, 2)) AS discount_pct,
try_cast(nullif(cells[8], '') AS VARCHAR) AS payment_method,
try_cast(nullif(cells[9], '') AS DECIMAL(12, 2)) AS gross_amount
