-- The `cells` of a line of the customers feed, as typed columns.
try_cast(nullif(cells[1], '') AS BIGINT) AS customer_id,
try_cast(nullif(cells[2], '') AS VARCHAR) AS customer_name,
try_cast(nullif(cells[3], '') AS VARCHAR) AS gender,
try_cast(nullif(cells[4], '') AS INT) AS age,
try_cast(nullif(cells[5], '') AS VARCHAR) AS city,
try_cast(nullif(cells[6], '') AS VARCHAR) AS state,
try_cast(nullif(cells[7], '') AS VARCHAR) AS region,
try_cast(nullif(cells[8], '') AS DATE) AS signup_date,
try_cast(nullif(cells[9], '') AS VARCHAR) AS segment
