"""Named jobs over the Parquet tables of one data folder.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the folder that
holds ``<table>.parquet``.  Where a job's result can be stated in SQL, the module keeps a
DuckDB query for it beside the job, named ``<JOB>_SQL``, used to test the job.
"""
