"""Named jobs: each reads the project's tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``.  Jobs that write tables put them in a
fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.  Where plain SQL can state a job's answer, the SQL sits
beside the job as a constant named after what it computes; it runs on DuckDB
over the same tables and serves as an independent check.
"""
