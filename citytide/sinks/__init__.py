"""Data sinks: partitioned Parquet tables and their load modes, the catalog, and SQL databases."""
