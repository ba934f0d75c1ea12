"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that publish tables or files also take ``out_dir``. If it is omitted, they write under the
application's scratch directory, which exists until the application ends.
"""
