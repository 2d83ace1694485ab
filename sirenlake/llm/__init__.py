"""Text corpus preparation for language-model training: filters, scans, deduplication, search, mixing and packing.

Nothing else in the library depends on this package.
"""
