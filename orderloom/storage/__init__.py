"""Storage backends: Parquet tables with atomic commits, and relational databases."""
