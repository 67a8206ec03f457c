"""Operators that prepare text and vector tables for language-model training.

Each module holds one operator over DataFrames and a job ``(spark, root) -> DataFrame``
that applies it to a whole table.  The rest of the library does not import this package.
"""
