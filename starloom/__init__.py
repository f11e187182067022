"""starloom: dimensional ETL and analytics on Spark.

Raw song files, activity logs, event CSVs, arrival records and their code
lists become star schemas, keyed lookup tables and an immigration model,
with append, replace, upsert and incremental loads, surrogate keys,
data-quality checks and ready-made analytic queries.

Everything is a DataFrame, Spark SQL or Structured Streaming job.
"""

__version__ = "0.1.0"
