"""Spark jobs. Each takes a SparkSession and a source of input tables, and returns its result as a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
