"""Ready-to-run queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write also accept `warehouse`, the output directory for tables and exports. It defaults
to a new directory under `spark.checkpoint.dir`.
"""
