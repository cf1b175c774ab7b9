"""Prepare a text corpus for language-model training: extract, filter, deduplicate, count, mix.

Operators take documents as rows with ``doc_id`` and ``text``. See `documents` for the shared
handling of nulls, duplicates and extra columns.
"""
