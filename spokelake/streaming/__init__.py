"""Structured Streaming jobs.

These jobs must not drop late data, so they cannot use watermarks to bound their state. State that
grows with the data is instead stored in partitioned tables, and each micro-batch rewrites only the
affected partitions. All sinks are idempotent, which together with checkpointing gives exactly-once
semantics.
"""
