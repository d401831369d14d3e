"""Text corpus preparation for language-model training: filtering, deduplication, tokenisation, packing and search.

Nothing else in the library imports this package.
"""
