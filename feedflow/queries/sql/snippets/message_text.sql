-- Spark writes a character beyond the basic plane as two escapes; the value is the same.
array_to_string(list_transform(string_split(object, ''), lambda c: CASE
    WHEN unicode(c) < 65536 THEN c
    ELSE printf('\u%X\u%X', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
END), '')
