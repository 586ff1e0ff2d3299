"""Spark jobs for an online jewellery shop's clickstream.

The package turns raw topic deliveries, push envelopes and the stored event
history into parsed events, dead letters, per-window archives, per-device
activity profiles, a relational warehouse model and analytics reports.
Every job is a DataFrame plan; the same operators serve batch and
Structured Streaming.

Layout:

* ``functions``  column expressions (strict JSON, IP addresses, typed ids)
* ``sources``    readers for the shop's tables and streams
* ``operators``  DataFrame-to-DataFrame building blocks
* ``streaming``  checkpointed streaming queries and their sinks
* ``plans``      the named jobs, each a function of (spark, tables_dir)
"""

__all__ = ["session"]
