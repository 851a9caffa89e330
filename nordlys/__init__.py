"""nordlys: batch and streaming analytics jobs built on PySpark DataFrames.

Four families of work are covered:

* sales: find the leading publisher of a sales export and report its totals per year;
* matches: turn a hockey shot feed into game results, league tables and per-season leaders;
* words: clean multilingual article text into per-language word statistics;
* places: narrow building positions to a compact cluster around an anchor with repeated K-Means.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan and keep
the work inside whole-stage code generation. The ``plans`` package wires the operators
into end-to-end jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
