"""Runnable jobs: each takes (spark, source_dir) and returns the result DataFrame.

A job reads the raw feeds of ``source_dir`` (or the warehouse tables built from
them, building any pending loads first) and leaves writing the result to the
caller.  The warehouse itself lives in the shared folder named by
``spark.checkpoint.dir``.
"""
