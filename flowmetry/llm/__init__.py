"""Operators for preparing language-model training data.

Each module holds one operator with a general interface (DataFrames in, DataFrames out) and one query
``(spark, tables_dir) -> DataFrame`` that applies it to a whole exported table.
"""
