"""Storage readers and writers for Parquet files, catalog tables, indexes and cell tables."""
