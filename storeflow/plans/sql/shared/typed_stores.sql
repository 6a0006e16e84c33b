-- The `cells` of a line of the stores feed, as typed columns.
try_cast(nullif(cells[1], '') AS BIGINT) AS store_id,
try_cast(nullif(cells[2], '') AS VARCHAR) AS store_name,
try_cast(nullif(cells[3], '') AS VARCHAR) AS city,
try_cast(nullif(cells[4], '') AS VARCHAR) AS state,
try_cast(nullif(cells[5], '') AS VARCHAR) AS region
