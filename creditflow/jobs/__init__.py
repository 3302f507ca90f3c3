"""Ready-to-run jobs over the raw tables.

Every job is a function of ``(spark, data_dir)``: it reads the tables it
needs from ``<data_dir>/<table>.parquet`` with their declared schemas and
returns a DataFrame.  Jobs that store tables, models or files write them to
a fresh folder under the cluster's ``spark.checkpoint.dir``.
"""
