"""Ready-to-run jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs never modify their input: any output is written to a new directory under ``spark.checkpoint.dir``.
To persist a warehouse across runs, use the plans and streaming jobs directly, or the CLI.
"""
