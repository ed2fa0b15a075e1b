"""rowcraft: batch and streaming table jobs expressed as lazy Spark DataFrame plans.

The package is organised by role:

- ``sources``: loading Parquet tables and parsing raw CSV / JSON text feeds.
- ``functions``: column expressions (money arithmetic, rounding, dates, arrays).
- ``operators``: DataFrame-to-DataFrame building blocks (joins, aggregates,
  null handling, ordering, schema binding, partitioning, user functions).
- ``plans``: the named jobs over the shop, store, bike, restaurant, channel,
  survey and link tables, each next to the SQL that states its result.
- ``streaming``: Structured Streaming versions of the ingest and totals jobs.

Every function builds a plan and returns a DataFrame; nothing collects rows to
the Python driver except where a job's result is a single scalar row by design.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
