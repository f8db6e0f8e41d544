"""Prepare text corpora for language-model training: cleaning, deduplication, mixing, packing and sharding.

Documents are rows with a ``doc_id`` and a ``text``. Operators that return documents preserve all other columns, but an
output column overwrites an input column of the same name. Empty input gives an empty result with the usual schema.
"""
