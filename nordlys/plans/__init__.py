"""End-to-end jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the input tables and returns a
DataFrame; jobs that write tables put them below the shared folder named by
``spark.checkpoint.dir`` unless an output folder is given. Where SQL can state what a job
returns, its module carries that SQL as a constant (DuckDB dialect, over views named
after the input tables) so tests can check the Spark plan against it.
"""
