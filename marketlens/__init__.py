"""marketlens: retail, order, address, text and social-post analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function over Spark's
DataFrame API, so one implementation serves batch tables and streams, and
Catalyst plans the work (pushdown, pruning, join strategy, partial
aggregation).

Sub-packages:

* ``functions`` - column expressions shared by the jobs (text-number parsing,
  trimming, dates, quarter-hour labels, JSON posts).
* ``sources`` - readers and writers: delimited files, text, ORC, catalog
  tables, file listings, JDBC and the NoSQL/search/message connectors.
* ``operators`` - the table operators of each workload.
* ``plans`` - whole jobs and the named queries, each a function of
  ``(spark, data_dir)`` over the Parquet tables in ``data_dir``.
* ``streaming`` - Structured Streaming jobs over message envelopes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
