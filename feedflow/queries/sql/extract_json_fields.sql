SELECT * FROM stored_records
