"""Text preprocessing for language model training: filtering, deduplication and packing.

The operators take and return DataFrames. Nothing else in the library depends on this package.
"""
