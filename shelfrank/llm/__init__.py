"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and share these rules:

- Null text is treated as an empty string, and invalid UTF-8 is read as U+FFFD. Text is never truncated.
- Other columns are never read. An output column replaces any existing column of the same name.
- Empty input produces an empty result with the usual output schema.

Each operator documents how it handles null ids, duplicate rows and ties. ``jobs`` applies them to stored tables.
"""
