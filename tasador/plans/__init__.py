"""End-to-end jobs over a folder of listing tables.

Every job is a function ``job(spark, folder, **params) -> DataFrame`` that reads the
tables it needs from ``folder`` and returns a lazy result; nothing is collected.  Where
a job's result can be stated in SQL, the module keeps that SQL beside the job as a
constant ending in ``_SQL``; the tests run it with DuckDB over the same tables and
compare.
"""
