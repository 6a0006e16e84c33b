WITH declared AS (SELECT feed, list(column_name ORDER BY place) AS wanted FROM ({feed_columns}) GROUP BY feed),
files AS (
    SELECT file_name, feed, count(*) FILTER (line_no <> 1) AS data_lines,
           string_split(max({line_text}) FILTER (line_no = 1), ',') AS names
    FROM csv_lines GROUP BY file_name, feed
)
SELECT file_name, feed, data_lines,
       CASE WHEN names IS NULL THEN 'no_header' WHEN names = wanted THEN 'ok'
            WHEN NOT list_has_all(names, wanted) THEN 'missing_columns'
            WHEN len(names) > len(wanted) THEN 'extra_columns' ELSE 'reordered' END AS status
FROM files JOIN declared USING (feed)
