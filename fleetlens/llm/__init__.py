"""Text preprocessing for language-model training: extract, filter, deduplicate, tokenize and pack.

The operators take and return DataFrames; ``jobs`` applies each to a directory of corpus tables.
Nothing else in the library depends on this package.
"""
