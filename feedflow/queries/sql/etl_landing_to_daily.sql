SELECT * EXCLUDE (file_name) FROM cleansed_landing
