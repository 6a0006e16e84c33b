-- Why `cell` doesn't fit a column of `kind` and `max_length`, or NULL.
CASE WHEN cell = '' THEN NULL
     WHEN kind = 'VARCHAR' THEN if(length(cell) > max_length, 'too_long', NULL)
     WHEN kind = 'DATE' THEN if(
         regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(cell AS DATE) >= DATE '0001-01-01',
         NULL, 'malformed')
     WHEN NOT regexp_full_match(cell, if(kind LIKE 'DECIMAL%', '-?[0-9]+(\.[0-9]+)?', '-?[0-9]+')) THEN 'malformed'
     WHEN CASE kind WHEN 'INT' THEN try_cast(cell AS INT) IS NULL
                    WHEN 'BIGINT' THEN try_cast(cell AS BIGINT) IS NULL
                    WHEN 'DECIMAL(5, 2)' THEN coalesce(abs(try_cast(cell AS DECIMAL(38, 2))) >= 1000, true)
                    WHEN 'DECIMAL(10, 2)' THEN coalesce(abs(try_cast(cell AS DECIMAL(38, 2))) >= 100000000, true)
                    ELSE coalesce(abs(try_cast(cell AS DECIMAL(38, 2))) >= 10000000000, true) END
     THEN 'out_of_range' END
