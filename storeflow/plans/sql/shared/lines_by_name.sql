-- The readable lines, with their cells put in the feed's column order.
WITH declared AS (SELECT * REPLACE (NULL::INT AS max_length) FROM ({feed_columns})),
split AS (
    SELECT file_name, line_no, feed,
           [if(c LIKE '"%', replace(c[2:-2], '""', '"'), c)
            FOR c IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS found
    FROM (SELECT *, {line_text} AS text FROM csv_lines)
    WHERE regexp_full_match(text || ',', '(("(?:[^"]|"")*"|[^",]*),)+')
), checked AS (
    SELECT l.file_name, l.line_no, l.feed, place, l.found[list_position(h.found, column_name)] AS cell,
           len([n FOR n IN h.found IF n = column_name]) = 1 AND ({cell_fault}) IS NULL AS fits
    FROM split l JOIN split h USING (file_name, feed) JOIN declared USING (feed)
    WHERE h.line_no = 1 AND l.line_no <> 1 AND len(l.found) = len(h.found)
)
SELECT file_name, line_no, feed, list(cell ORDER BY place) AS cells FROM checked GROUP BY ALL HAVING bool_and(fits)
