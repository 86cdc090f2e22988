"""tidewater: analytics on large tables and streams, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` - Column-level helpers (hashing, value bands, unit conversion).
* ``operators`` - DataFrame -> DataFrame operators: transforms, aggregates,
  windows, joins, ordering, sketches, profiling, partitioning, kernels and
  gridded-forecast analytics.
* ``sources``   - readers and writers: CSV, Parquet, Arrow IPC, shard folders,
  Parquet footer audits.
* ``streaming`` - the same operators kept up to date over a file stream.
* ``plans``     - ready-made jobs over the shop, web-log, taxi, forecast and
  regression tables; each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
