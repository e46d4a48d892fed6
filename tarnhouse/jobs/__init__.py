"""Batch jobs, grouped by domain.

Each job provides a DataFrame transformation for use in your own code, and an entry point
taking ``(spark, data_dir)`` that runs it on the datasets in a data directory.
"""
