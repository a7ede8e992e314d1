"""Batch jobs. Each takes a Spark session and a data directory and returns its result as a DataFrame.

Jobs that persist output also take ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with reference queries in plain
DuckDB SQL. These are not designed to scale; the tests compare the jobs' results against them.
"""
