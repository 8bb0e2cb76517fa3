"""Mobile-data usage analytics on Spark.

Decode JSON usage records, archive them by hour, enrich them with customer
rows, and total bytes per app, antenna and email in event-time windows, live
on Structured Streaming and hourly over the archive, flagging users over quota.
"""

__version__ = "0.1.0"
