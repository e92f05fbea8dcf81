"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of catalog tables.

Each query applies operators with default settings to the ``sources.catalog.ParquetSource`` tables.
Queries that persist data take a third argument, ``store``: the directory for their tables. Rerunning
with the same directory reuses completed tables and resumes streams. If it is omitted, they use a
scratch directory that lasts until the application exits.

Where a query can be expressed in SQL, a constant named after it holds the DuckDB equivalent.
The tests compare the two results.
"""
