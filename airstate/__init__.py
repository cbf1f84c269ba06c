"""airstate: ADS-B state-vector analytics on Apache Spark.

Raw poller responses (JSON snapshots of aircraft state vectors) are decoded
into a typed, hour-partitioned state table, kept current by hourly loads,
backfills and Structured Streaming, and analysed with DataFrame functions and
Spark SQL views.  Every operator is a ``DataFrame -> DataFrame`` function so
batch jobs, streams and tests share the same code.
"""

__version__ = "0.1.0"
