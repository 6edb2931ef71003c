SELECT seq, feed_id, file_name, line FROM data_lines WHERE folder_date = DATE '2024-02-29'
