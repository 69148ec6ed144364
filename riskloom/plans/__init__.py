"""Batch jobs. Each takes a SparkSession and a data directory and returns its main result as a DataFrame.

Jobs that persist tables, models or reports also take an `output_dir` to write them to. Most modules
have a companion module with a `_sql` suffix. It computes the same results in DuckDB SQL, as an
independent reference implementation that the tests compare the jobs against.
"""
