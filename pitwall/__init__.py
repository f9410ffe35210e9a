"""pitwall: a Spark-native loading, modelling and monitoring platform for motor-racing data.

Raw tables are append-only and versioned by ``loaded_at``; every model reads
them through a latest-version-wins deduplication, so corrections and replays
never need an in-place update.  The package is organised as:

* ``pitwall.specs``      table declarations (columns, nullability, ranges, keys, topics)
* ``pitwall.sources``    readers: raw table folders, CSV text lines, topic records
* ``pitwall.functions``  column expressions (event ids, JSON text, rounding, null tokens)
* ``pitwall.operators``  generic DataFrame operators (dedup, default-filling join,
                         conforming, batch numbering, retention, compaction, key tests)
* ``pitwall.plans``      the models, marts, reports, monitoring and loading jobs
* ``pitwall.streaming``  Structured Streaming ingestion and incremental rollups
* ``pitwall.jobs``       one function per published query, taking ``(spark, folder)``
"""

__all__ = ["specs"]
