"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

Operators take DataFrames with ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where required.
Operators that add columns overwrite those of the same name and preserve the rest. Operators that return a new
table ignore any extra columns. See ``README.md`` in this package for an overview.
"""
