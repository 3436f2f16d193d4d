"""Text corpus preprocessing for training: deduplication, filtering, sanitisation, tokenisation and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for its operators.
"""
