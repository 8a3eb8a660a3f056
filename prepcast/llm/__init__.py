"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, tokenisation and packing.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this package.
"""
