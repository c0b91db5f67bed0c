"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``), returns its result as a DataFrame and, when
given an output folder, also writes the job's text or table outputs.
"""
