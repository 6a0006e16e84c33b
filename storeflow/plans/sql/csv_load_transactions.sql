SELECT file_name, line_no, {typed_transactions}
FROM ({lines_by_position}) WHERE feed = 'transactions' AND reason IS NULL
