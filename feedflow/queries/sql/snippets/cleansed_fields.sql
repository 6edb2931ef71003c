id, first_name, last_name, email, gender,
array_to_string(
    list_transform(string_split(lower(country), ' '), lambda word: upper(word[1]) || word[2:]), ' '
) AS country,
CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(date, 4) <> '0000'
     THEN try_strptime(date, '%d/%m/%Y')::DATE::VARCHAR END AS date,
CASE WHEN regexp_full_match(ip_address || '.', '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){4}')
     THEN ip_address ELSE '000.00.00.000' END AS ip_address
