"""Batch jobs. Each job takes a SparkSession and the raw data directory, and returns a DataFrame.

Jobs that publish a table accept an `output` path and return the rows as written. If `output` is omitted, they
write to a new path under the session's shared directory.
"""
