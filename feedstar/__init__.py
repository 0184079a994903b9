"""feedstar: a Spark-native customer-feedback warehouse.

Feedback arrives from three feeds (survey CSV files, a review table and a
comments REST API).  Each feed is normalized to one canonical record, appended
to an append-only staging history, and loaded into a star schema of four
dimensions (date, source, author, product) around one feedback fact.

Layout:

* ``functions``  -- Column expressions (labels, UTC days, parsing, ids).
* ``operators``  -- DataFrame -> DataFrame transformations (normalize, dedup,
  keys, merges, dimensions, facts, checks, reports).
* ``sources``    -- everything that reads or writes storage: input tables,
  CSV/JDBC/API feeds, the staging store and the versioned warehouse store.
* ``plans``      -- whole jobs: ingestion, the warehouse load, audits and the
  reports, each a function of ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of ingestion and loading.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
