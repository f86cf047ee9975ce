"""tidepool: message, event and table jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``    readers for landed topics, tables, text and CSV files, and seeded generators
* ``functions``  column expressions (JSON field extraction, classification, tokenizing, encodings)
* ``operators``  DataFrame -> DataFrame building blocks (dedup, skew-aware ordered scans,
                 sessions, enrichment joins, user-function aggregation)
* ``plans``      the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame
* ``streaming``  Structured Streaming forms of the jobs (relays, stateful totals, file streams)
* ``sinks``      topic-shaped folders, declared tables, search-index document frames
* ``tables``     Parquet table maintenance: create, delete, branch, merge, re-partition, compact
"""

__version__ = "0.1.0"
