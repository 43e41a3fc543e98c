"""Structured Streaming over landed page files: the ingest as a stream, and running
counts, de-duplication, cursors and sessions over the page stream."""
