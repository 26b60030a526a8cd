"""Data quality checks. Each returns its results as a DataFrame; the `require_` functions fail a load on any violation."""
