-- The `cells` of a line of the products feed, as typed columns.
try_cast(nullif(cells[1], '') AS BIGINT) AS product_id,
try_cast(nullif(cells[2], '') AS VARCHAR) AS category,
try_cast(nullif(cells[3], '') AS VARCHAR) AS subcategory,
try_cast(nullif(cells[4], '') AS VARCHAR) AS product_name,
try_cast(nullif(cells[5], '') AS DECIMAL(10, 2)) AS cost,
try_cast(nullif(cells[6], '') AS DECIMAL(10, 2)) AS price
