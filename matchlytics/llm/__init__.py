"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases the same way:

* Rows with a null id are dropped. Rows are deduplicated by id, keeping the one whose text sorts last.
* Null text is treated as an empty string, and long text is never truncated.
* Extra columns may have any type. An input column with the same name as an output column is replaced.
* Empty input produces an empty result with the usual schema.
"""
