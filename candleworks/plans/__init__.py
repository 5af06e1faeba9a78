"""Whole jobs over a folder of tables.

Every job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
take an optional target folder; without one they write to a new folder under
the session's ``spark.checkpoint.dir``.
"""
