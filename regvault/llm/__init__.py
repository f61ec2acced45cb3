"""Prepare a text corpus for LLM training: filter, scan, deduplicate, archive and pack.

Document operators read the `doc_id` and `text` columns. Reporting operators return the id plus
their result columns, while filtering and rewriting operators preserve the input columns.
"""
