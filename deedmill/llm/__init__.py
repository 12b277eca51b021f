"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with `doc_id` and `text` columns and handle edge cases
the same way:

- Null text is treated as an empty string, and text is never truncated.
- A "per row" result has one row for each input row. Rows with the same id and text count as one
  document and get the same result; rows that share only their id are separate documents.
- When documents are ordered by id, null ids sort last.
- Other columns are ignored regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result.
"""
