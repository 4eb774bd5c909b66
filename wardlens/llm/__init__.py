"""Prepare a text corpus for language model training.

Documents are rows with a ``doc_id`` and a ``text``. Operators pass all other columns through, except
that an output column replaces an input column of the same name. Words are delimited by ASCII
whitespace. Nothing else in the library depends on this package.
"""
