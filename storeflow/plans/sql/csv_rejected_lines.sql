SELECT file_name, line_no, feed, reason, faulty_column AS column_name FROM ({lines_by_position})
WHERE reason IS NOT NULL
