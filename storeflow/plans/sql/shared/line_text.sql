-- A line without its carriage return, and a header without its byte order mark.
regexp_replace(if(line_no = 1, regexp_replace(line, '^' || chr(65279), ''), line), chr(13) || '$', '')
