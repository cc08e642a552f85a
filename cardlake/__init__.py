"""cardlake: a Spark-native warehouse for card-transaction data.

Raw feeds (transactions, user and card dumps, merchant category codes, fraud
labels and delivered files) move through bronze, silver and gold tables in
ordered loads.  Dimensions keep type-2 history, transactions are joined to the
user and card versions valid at their time, and a star schema with credit
segments, risk flags and data-quality checks is published on top.

Sub-packages:

* ``sources``   - declared source schemas, readers for delivered files, sinks.
* ``functions`` - column expressions (money parsing, fingerprints, business rules).
* ``operators`` - generic DataFrame operators (incremental gates, upserts,
  type-2 history, point-in-time joins, cleaning, quality checks).
* ``plans``     - the bronze, silver and gold steps, the load store and the ordered load.
* ``streaming`` - Structured Streaming versions of the incremental loads.
* ``jobs``      - runnable jobs ``job(spark, source_dir) -> DataFrame``: warehouse tables,
  reports, checks, file ingestion, alternative load strategies and fraud scoring.
"""

__all__ = ["session"]
