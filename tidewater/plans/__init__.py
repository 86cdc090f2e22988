"""Ready-made jobs over the raw tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily.  Where the
result is exactly defined, a DuckDB SQL text stating the same answer sits
beside the job as a module constant named ``<JOB>_SQL``; the test-suite runs
both and compares them.
"""
