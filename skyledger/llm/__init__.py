"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and a null ``doc_id`` is passed through like any other id;
* invalid UTF-8 bytes are treated as replacement characters;
* every input row is a document, so duplicate rows each produce their own output;
* extra columns are ignored regardless of name, and filters pass them through unchanged;
* texts are never truncated, and an empty input produces an empty result.
"""
