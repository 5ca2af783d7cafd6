"""tessera: composable PySpark operators for relational reports, nested documents,
faceted aggregations, corpus term statistics, data cleaning and file ingestion.

Operators take and return DataFrames (or Columns); the ``plans`` package binds them
to named Parquet tables, and ``streaming`` runs the file ingestion jobs.
"""

__version__ = "0.1.0"
