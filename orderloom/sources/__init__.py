"""Data sources: Parquet extracts, CSV extracts and landed CSV files."""
