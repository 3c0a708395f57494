"""Entry points for all jobs and reports, called on a dataset as `function(spark, data_dir)`.

Jobs run on scratch tables and return the data they wrote; the dataset is never modified. The
constant after a function holds the equivalent DuckDB SQL, which tests use to verify its result.
"""
