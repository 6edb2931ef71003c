SELECT * FROM document_attempts
