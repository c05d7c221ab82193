"""starmart: star schemas and serving tables for a music-streaming service, on Spark.

Raw inputs are a song catalog and an app activity log.  The package provides
DataFrame operators (scan, conform, filter, join, merge by key, assign keys,
check, write) and composes them into four star-schema builds with different
rules (upsert, warehouse, lake, hourly), a set of query-keyed serving tables,
and incremental loads on Structured Streaming.
"""

__version__ = "0.1.0"
