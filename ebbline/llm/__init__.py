"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and search.

A document table has an integer ``doc_id`` column and a ``text`` column. Some operators also read a site column.
Nothing else in the library depends on this package.
"""
