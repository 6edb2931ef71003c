SELECT folder_date, line FROM data_lines
