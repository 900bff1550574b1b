"""marketlake: a Spark-native Bronze -> Silver -> Gold lake for market quotes.

Captured price responses land as Bronze JSON envelopes, are flattened into typed,
hour-partitioned Silver Parquet, and are summarised into Gold tables (hourly and
daily aggregates and the latest row per asset). Every transformation is a plain
DataFrame -> DataFrame function built from Spark's own operators, so Catalyst
plans it, pushes filters into scans and distributes it across a cluster.

Subpackages:

* ``functions`` -- column-level helpers (lenient numeric casts, ISO-8601 time
  parsing, UTC formatting, JSON body checks).
* ``sources``   -- reading and writing the lake's tables and folders.
* ``operators`` -- DataFrame transformations (flattening, aggregation, snapshots,
  analytics and data-quality checks).
* ``plans``     -- whole jobs that read tables, run operators and write results.
* ``streaming`` -- Structured Streaming versions of the ingest and Gold jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
