SELECT * FROM source_documents
WHERE json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\[')
