"""Operators that turn a raw corpus into training data for language models.

Nothing else in feedflow depends on this package. Its operators take documents as a DataFrame with
an integer `doc_id` and a string `text`, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- Other columns may have any name and type, and are never inspected. An operator that adds columns
  overwrites existing ones of the same name; an operator that filters preserves the input schema.
- Empty input yields empty output.
"""
