"""Structured Streaming jobs. Each takes a streaming DataFrame and returns the started query.

Blocks are backfilled days late, so no job uses a watermark and late data is never dropped. Spark
may replay a micro-batch after a restart, so every sink is idempotent: it either skips existing
keys or upserts aggregates computed from Spark's checkpointed state.
"""
