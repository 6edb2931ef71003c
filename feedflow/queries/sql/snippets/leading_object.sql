CASE WHEN regexp_matches(text, '^[ \t\r\n]*\{') THEN list_filter(
    list_transform(
        range(1, len(string_split(text, '}'))),
        lambda braces: array_to_string(string_split(text, '}')[:braces], '}') || '}'
    ),
    lambda candidate: json_valid(candidate)
)[1] END
