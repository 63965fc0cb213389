"""Ready-to-run jobs over the event tables.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; parameters such as window sizes, n and
user names are keyword arguments with the documented defaults. Where a
job's result can be stated in plain SQL, a ``*_SQL`` constant beside it
gives that statement over the same tables (registered as views under their
table names); the test suite runs it in DuckDB and compares.
"""
