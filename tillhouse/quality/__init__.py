"""Data quality checks that detect and explain bad data in each layer."""
