"""Incremental maintenance with Structured Streaming.

Each job reads a folder of Parquet files as they arrive and keeps a result
table current.  Progress lives in a checkpoint folder, so a stopped stream
restarts where it left off; every micro-batch either merges idempotently
(keyed upserts) or updates checkpointed state, so a replayed batch neither
loses nor double-counts rows.
"""
