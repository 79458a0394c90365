"""Jobs over a folder of input tables.

Each job takes ``(spark, folder)`` (plus its parameters), where ``folder``
holds the raw tables as ``<name>.parquet``, and returns the report as a lazy
DataFrame.  Jobs that publish files (the warehouse build, exports,
quarantine) write under the session's shared folder and return what they
wrote, read back.

Several jobs carry a DuckDB query, ``*_SQL``, that states the same result over
the same tables; the test suite compares the two.
"""
