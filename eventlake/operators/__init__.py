"""DataFrame-in, DataFrame-out operators of the ingest and its reports."""
