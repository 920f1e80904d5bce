"""logweir: log ingestion and pipeline analytics on Apache Spark.

The library turns landed HTTP requests into encoded log events (admission),
decodes delivered log messages tolerantly with poison messages set aside,
stores each business key exactly once despite redelivery, and reports on
latency, throughput, backlog, drain time and duplicates.  Every job is a plain
``DataFrame -> DataFrame`` function that works the same on batch and on
streaming input.
"""

__version__ = "0.1.0"
