"""txaudit: audit of financial transaction events on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``   - table readers and the broker-feed decoder.
* ``functions`` - column expressions: seals, JSON text, masking.
* ``operators`` - the audit operators (ledger, alerts, statistics, lookups,
  dashboards, reports, integrity, access audit, features, metrics, model).
* ``streaming`` - the Bronze/Silver/Gold medallion as Structured Streaming
  queries with checkpoints.
* ``plans``     - runnable jobs that read the tables from a folder and
  return the result of one named query.
"""

__version__ = "0.1.0"
