"""Output sinks: versioned Parquet tables, a key-value store and an offset database."""
