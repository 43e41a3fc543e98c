"""Jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

The folder holds one Parquet dataset per table: feed_pages, feed_requests,
feed_cursors, org_events, event_archive and actor_labels. Jobs that write (ingest,
table maintenance, streams) work in a fresh folder under the session's checkpoint
root, seeded from the stored table and cursor log of the input folder, and return
what they wrote, read back.
"""
