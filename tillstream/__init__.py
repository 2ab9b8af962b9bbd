"""tillstream: sales analytics for purchase transactions on Apache Spark.

The package turns the purchase events of an online shop into windowed revenue
summaries, dashboard panels, search documents and data-quality reports.  Every
job is a DataFrame function, so the same code serves batch backfills and
Structured Streaming runs.

Layout:

* ``functions`` - column expressions (JSON field access, money, time formats).
* ``sources``   - declared schemas and readers for the landed tables and streams.
* ``operators`` - DataFrame -> DataFrame building blocks (decoding, windows,
  ordering, merges, offsets).
* ``plans``     - the named jobs, each taking a SparkSession and a tables folder.
* ``streaming`` - the long-running Structured Streaming jobs.
* ``sinks``     - file, upsert-log and JDBC writers.
"""

__version__ = "0.1.0"
