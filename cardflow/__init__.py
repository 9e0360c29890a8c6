"""Card-transaction and loan-application analytics on Spark.

Cleaning transforms, current snapshots, account questions, reports,
data-quality checks, feed parsing, loan-page ingestion and streaming
ingest, all written as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
