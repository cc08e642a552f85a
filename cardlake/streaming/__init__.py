"""Structured Streaming forms of the incremental loads (file arrivals, ``foreachBatch`` sinks)."""
