"""Table sources: the raw parquet tables and the keyed feature tables."""
