"""payrecon: payment reconciliation and pipeline monitoring on Apache Spark.

The package turns a stream of JSON payment messages and batches of settlement
CSV files into validated, deduplicated and reconciled tables, and keeps per-run
metrics of the pipeline that does it, scored against a frozen baseline.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the same code serves batch jobs and Structured
Streaming queries and stays inside whole-stage code generation.

Sub-packages:

* ``functions`` - column expressions (strict text parsing, JSON fields, UTF-8).
* ``operators`` - parsing, validation, dedup, reconciliation, metrics,
  anomaly detection and reports.
* ``sources``   - readers and writers: message topic, settlement CSV files,
  path-based tables, upserts.
* ``streaming`` - incremental bronze and silver queries and the triggered run.
* ``plans``     - end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
