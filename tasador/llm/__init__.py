"""Operators for preparing text corpora: token files, packing, sharding, near-duplicate
joins, quality and URL filters, licence scans, language spans, deduplication and mixing.

``jobs`` applies each operator to the tables of a folder; every other module holds one
operator with its own interface.
"""
