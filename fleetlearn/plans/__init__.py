"""Ready-to-run jobs over the project's tables.

Each job takes a Spark session and the folder holding the tables
(``{base}/{table}.parquet``) and returns a DataFrame. Some jobs also write
their outputs (clean tables, metrics, reports, model bundles) under the
session's shared work folder. Where a job's result can be stated in SQL, the
module carries that SQL as a constant named ``<JOB>_SQL``; tests run it in
DuckDB over the same tables and compare.
"""
