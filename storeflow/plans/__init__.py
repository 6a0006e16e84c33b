"""Runnable reports and jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take `output_dir` or `warehouse_dir`, which defaults to a new directory
under spark.checkpoint.dir. `sql/` contains equivalent SQL queries that the tests compare against.
"""
