"""orderlake: an e-commerce order lakehouse on Spark.

Raw marketplace exports (orders, order lines, payments, customers, products,
sellers) are published as keyed JSON messages, cleaned by Structured Streaming
into append-only silver Parquet tables, and aggregated into gold KPI tables
written to Parquet and a JDBC database.  Every step is a DataFrame function, so
the same code runs over a batch table or a stream.
"""

__version__ = "0.1.0"
