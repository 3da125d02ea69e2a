"""End-to-end queries.

Each module holds ``DataFrame -> DataFrame`` plans plus *job* functions of
``(spark, folder)`` that read the stored tables under ``folder`` and run a
plan over all of them.  Where a job's result can be stated in SQL, a DuckDB
query over the same tables sits beside it as a constant ending in ``_SQL``;
the tests compare the two.
"""
