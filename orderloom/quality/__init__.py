"""Data-quality checks. Each returns a DataFrame, so results can be stored, joined and tracked."""
