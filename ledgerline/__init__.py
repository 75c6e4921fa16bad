"""ledgerline: payment-provider analytics on Apache Spark.

Seven landing feeds (merchants, customers, payment instruments, orders,
transactions, payouts, disputes) flow through raw (bronze), conformed
(silver), joined (silver L2) and analytic (gold) tables.  Every step is a
DataFrame-to-DataFrame function, shared by batch and Structured Streaming
runs, so Catalyst plans the whole flow and the work scales with the cluster.

Subpackages
-----------
functions   column-expression helpers and the named quality rules
sources     feed readers, table catalog, Parquet file inspection
operators   conformance, joins, views, aggregates, scores, reports
streaming   incremental ingest, streaming joins, windows, refresh
plans       ready-to-run jobs taking ``(spark, data_dir)``
"""

AS_OF = "2025-07-01"
"""Default as-of date for ages and trailing windows."""
