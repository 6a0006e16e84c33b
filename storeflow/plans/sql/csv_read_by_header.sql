SELECT file_name, line_no, {typed_customers}
FROM ({lines_by_name}) WHERE feed = 'customers'
