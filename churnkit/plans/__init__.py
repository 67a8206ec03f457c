"""Jobs: each reads the input tables under a folder and returns its result.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
folders, so the same job runs on any copy of the tables.
"""
