"""marketframe: market-data preparation and return analytics on Spark.

The package turns a raw end-of-day quotes feed, a staged company directory, a
market list, index levels and a trading calendar into clean keyed tables,
coverage and quality audits, a gap-filled monthly return panel and per-symbol
performance and risk figures.  Everything is expressed with DataFrame and
Spark SQL operations so that Catalyst plans it and the work is spread over the
cluster; data stays in long form (one row per symbol and date).

Layout:

* ``sources``    -- readers and writers: Parquet tables, CSV, JDBC, table workspace.
* ``functions``  -- Column expressions: text cleaning, market-cap parsing, Student's t.
* ``operators``  -- DataFrame-to-DataFrame building blocks (joins, audits, time series,
  versioning, statistics).
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
