"""PySpark pipelines that load retail point-of-sale exports into bronze, silver and gold tables."""
