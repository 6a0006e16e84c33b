-- Every line below a header, with its cells and any reason to refuse it.
WITH declared AS ({feed_columns}),
split AS (SELECT file_name, line_no, feed, string_split({line_text}, ',') AS cells FROM csv_lines WHERE line_no <> 1),
checked AS (SELECT *, cells[place] AS cell, {cell_fault} AS fault FROM split JOIN declared USING (feed))
SELECT file_name, line_no, feed, cells,
       if(len(cells) <> count(*), 'cell_count', arg_min(fault, place) FILTER (fault IS NOT NULL)) AS reason,
       if(len(cells) <> count(*), NULL, arg_min(column_name, place) FILTER (fault IS NOT NULL)) AS faulty_column
FROM checked GROUP BY file_name, line_no, feed, cells
