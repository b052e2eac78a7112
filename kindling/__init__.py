"""kindling: incremental dimensional warehousing on Apache Spark.

The package turns messy daily CSV exports into a typed raw table, keeps that
table current with key-based upserts, builds date and lookup dimensions plus an
incrementally refreshed fact table, checks the result and answers star-schema
reports.  Every step is a DataFrame transformation that Spark plans and runs.

Layout:

* ``kindling.functions`` - column expressions (cleansing, parsing, calendar, keys)
* ``kindling.sources``   - CSV scans, line-level CSV parsing, versioned table storage
* ``kindling.operators`` - generic warehouse operators (cleanse, upsert, dimensions,
  quality checks, clustered writes, profiling)
* ``kindling.plans``     - the fire-incident warehouse assembled from the operators
* ``kindling.streaming`` - continuous ingestion of export files with Structured Streaming
"""

__version__ = "0.1.0"
