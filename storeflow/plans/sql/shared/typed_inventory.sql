-- The `cells` of a line of the inventory feed, as typed columns.
try_cast(nullif(cells[1], '') AS BIGINT) AS product_id,
try_cast(nullif(cells[2], '') AS DATE) AS date,
try_cast(nullif(cells[3], '') AS INT) AS opening_stock,
try_cast(nullif(cells[4], '') AS INT) AS purchased,
try_cast(nullif(cells[5], '') AS INT) AS sold,
try_cast(nullif(cells[6], '') AS INT) AS closing_stock
