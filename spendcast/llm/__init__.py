"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator as DataFrame transformations; ``jobs`` runs them on the tables in
a data directory. Documents have ``doc_id`` and ``text`` columns. Unless an operator documents otherwise,
null text is treated as empty, empty input produces empty output, and words are delimited by ASCII
whitespace. Where input columns are preserved, an output column overwrites any input column of the same name.

Nothing else in the library imports this package.
"""
