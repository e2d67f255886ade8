"""End-to-end jobs over a folder of network tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
files, reads what it needs with the declared schemas, and returns a
DataFrame.  Jobs that maintain tables also write their outputs under the
session's shared checkpoint folder.
"""
