"""Reports and end-to-end jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The matching ``*_sql`` modules provide reference implementations in plain DuckDB SQL, not optimized for
scale. The tests check that both produce the same results.
"""
