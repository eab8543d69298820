"""Spark-native retail analytics: ingest, star-schema load, data-quality audits and reports.

The package turns a fashion retailer's raw purchase log, customer file and article
catalogue into a five-table star schema (four dimensions and one fact) stored as
Parquet, and computes the business reports and dashboard datasets on top of it.
Every step is a Spark DataFrame plan; nothing is collected to the driver except
scalar statistics such as a median or a maximum key.
"""

__version__ = "0.1.0"
