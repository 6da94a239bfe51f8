"""Structured Streaming jobs over landed files.

File sources keep a log of the files each micro-batch read in the checkpoint, so a
restarted query neither re-reads nor skips a file; sinks are either the exactly-once
Parquet file sink or ``foreachBatch`` writers that are idempotent per batch id.
"""
