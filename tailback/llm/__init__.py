"""Prepare text corpora for language model training: extraction, archiving, scoring, cleaning and packing.

Document rows have ``doc_id`` and ``text`` columns; page rows have ``page_id``, ``url`` and ``html``.
Other columns are ignored or passed through, regardless of name. Spark handles partitioning and
shuffling, and each task processes its partition with NumPy and Arrow. No other part of the library
imports this package.
"""
