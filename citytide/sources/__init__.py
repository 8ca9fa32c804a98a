"""Data ingestion: planning and fetching requests, reading tables, and parsing landed responses."""
