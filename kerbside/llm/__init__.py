"""Operators that turn a collection of documents into training data for language models.

All operators take a DataFrame with `doc_id` (integer) and `text` columns and follow these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are allowed under any name. Filters pass them through unchanged, operators that add
  columns overwrite those with the same name, and reports omit them.

Each operator documents how it handles ties, duplicate rows and null ids.
"""
