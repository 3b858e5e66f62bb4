"""End-to-end ETL jobs that load source data into stored tables."""
