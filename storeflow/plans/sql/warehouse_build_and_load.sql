WITH {parsed_deliveries},
loads AS (SELECT *, replace(table_name, 'pos_', '') AS feed FROM ({warehouse_load}))
SELECT feed, count(line_no) AS lines_read, count(reason) AS lines_unparsed, rows_accepted, rows_after
FROM loads LEFT JOIN lines USING (feed) GROUP BY feed, rows_accepted, rows_after
