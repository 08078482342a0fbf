"""sparkgate: data-quality checks and release-gate decisions as Spark jobs.

The library checks large tables against declared constraints, reconciles
orders with invoices, audits recent changes, summarises load-test samples,
recorded API traffic and host readings against service levels, and rolls
every outcome up into an approve-or-reject decision per gate run.  All
results are ordinary DataFrames, so evidence stays queryable.

Layout:

* ``sources``   - typed reads of tables, CSV result files, logs and sinks
* ``functions`` - column expressions shared by many jobs (parsers, thresholds)
* ``operators`` - reusable checks, joins and aggregates over DataFrames
* ``plans``     - the gate's jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming variants of the load and ingest jobs
"""

__all__ = ["session"]
