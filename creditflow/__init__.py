"""creditflow: credit-risk feature, training and scoring jobs on Apache Spark.

The package turns raw loan-application tables (applications, earlier
applications, instalment payments, credit-bureau records and their monthly
balances) into per-applicant feature tables, trains class-weighted default
models per customer segment, and scores applicants in batch or as a stream.

Layout:

* ``functions``  column expressions (ratios, flags, null handling, parsing)
* ``operators``  generic DataFrame -> DataFrame steps (columns, cleaning,
  encoding, aggregation, profiling, sampling) and ``pyspark.ml`` stages
* ``sources``    table readers with declared schemas, file scans and sinks
* ``plans``      the credit domain: feature blocks, training tables, models,
  request parsing and scoring
* ``streaming``  Structured Streaming scoring of request files
* ``jobs``       ready-to-run jobs of ``(spark, data_dir)`` over the raw tables
"""

__version__ = "0.1.0"
