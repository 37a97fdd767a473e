"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder that holds the project's
tables (``<name>.parquet``) and returns a DataFrame.  Jobs that write (topic
folders, revision tables, exports, quarantine) write under the cluster's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read
back.
"""
