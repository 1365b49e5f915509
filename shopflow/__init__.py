"""shopflow: order and fulfilment analytics for an online shop, on Spark.

Packages:

- ``shopflow.sources``: table, file, snapshot and JDBC readers and writers, and
  versioned tables that are replaced atomically.
- ``shopflow.functions``: column expressions (order-number formats, labels,
  date parts, repeatable hashing).
- ``shopflow.operators``: DataFrame-to-DataFrame building blocks (upserts,
  lifecycle rules, breakdowns, the report, sampling, audits, sketches).
- ``shopflow.plans``: whole jobs over a folder of tables (daily load, refresh,
  reports, audits), each a function of ``(spark, tables_folder)``.
- ``shopflow.streaming``: the same loads and counts as Structured Streaming
  queries.
"""
