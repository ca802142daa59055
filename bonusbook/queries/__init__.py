"""Entry points that take a SparkSession and a data directory and return a DataFrame.

Queries that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
