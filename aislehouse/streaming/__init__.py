"""Structured Streaming jobs: file ingest, change feeds and triggered merges.

Every stream writes through ``foreachBatch`` into folders named after its
batch id, overwriting them, so a batch that Spark replays after a failure
rewrites the same output instead of adding to it.  Readers only see batches
the stream's checkpoint has committed or, for bronze, whole loads.
"""
