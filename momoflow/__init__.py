"""momoflow: mobile-money transaction analytics on Spark.

The package turns landed operator files into a clean, enriched transaction
layer, models it as a star schema, loads it into a warehouse table and reports
on it, using DataFrame, SQL and Structured Streaming operations only.

Sub-packages:

* ``functions``  column expressions (cleaning rules, exact rounding, text forms)
* ``sources``    readers and writers (CSV landing files, Parquet layers, JDBC, JSON report)
* ``operators``  DataFrame -> DataFrame building blocks (clean, star schema, dedup, audit)
* ``plans``      analytical queries and batch jobs over a data folder
* ``streaming``  incremental and event-time jobs over a folder of landed files
"""

__version__ = "0.1.0"
