"""catalog_refinery: turn raw film and TV catalogue exports into analysis-ready tables with Spark.

The package is organised the way a data team reads a pipeline:

* ``functions``  - column expressions that parse the messy text fields (lists, dates, durations).
* ``sources``    - readers for the raw inputs: loaded record tables and CSV export files.
* ``operators``  - DataFrame -> DataFrame steps: bronze/silver/gold layers, versioning, analytics.
* ``plans``      - multi-step jobs: safe table refresh, the end-to-end batch pipeline.
* ``streaming``  - Structured Streaming jobs: incremental ingest, live counts, streaming upserts.
* ``jobs``       - one function per named report ``(spark, data_dir) -> DataFrame``.

Everything is expressed with built-in Spark SQL expressions so Catalyst can prune,
push down and code-generate; nothing collects table data to the driver.
"""

__version__ = "0.1.0"
