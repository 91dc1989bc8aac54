"""Text corpus preparation for model training: extraction, filtering, deduplication and mixing.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies them to a directory of
tables with production parameters. The rest of the library does not depend on this package.
"""
