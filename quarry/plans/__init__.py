"""The analyses, one module per domain.

Each analysis is a function from DataFrames to a DataFrame.  Each module also
offers, under the analysis's name, a job taking ``(spark, tables_dir)`` that
reads its input tables from ``<tables_dir>/<table>.parquet``, runs it and
performs its writes.  Where a query's result can be stated in SQL, the
module holds that SQL as a constant named ``<QUERY>_SQL``; tests compare the
job with it on DuckDB.
"""
