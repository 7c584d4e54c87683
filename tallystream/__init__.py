"""tallystream: per-user action counting over a queue of JSON event messages, on Spark.

Raw queue envelopes are decoded and validated with built-in Spark expressions, counted per
user, and the changed all-time totals are upserted into a keyed stats table. The same
operators serve a Structured Streaming job and a batch backfill over an archive.
"""

from tallystream.config import JobConfig, StatsTarget

__all__ = ["JobConfig", "StatsTarget"]
