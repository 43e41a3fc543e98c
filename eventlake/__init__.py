"""eventlake: incremental ingestion and analytics of organization activity events on Spark.

Landed pages of each organization's newest-first event feed are flattened, validated,
cut off at the cursor each feed reached last time, labelled with the organization,
reduced to one row per event id and upserted into a date-partitioned Parquet table.
A cursor log records how far each feed was read. Around that core sit data-quality
reports over the landed pages and the stored table, analytics over the stored table
and the flat event archive, and Structured Streaming variants of the ingest.
"""

__all__ = ["schema", "session"]
