SELECT * FROM ({text_values}) WHERE value_length > max_length
