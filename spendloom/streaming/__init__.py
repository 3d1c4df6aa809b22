"""Structured Streaming jobs that update warehouse tables as new files arrive.

Input can arrive out of order or days late and must still be processed, so no job uses a watermark. State is kept in
partitioned tables instead of Spark's state store, where it could never be evicted. Every micro-batch is idempotent,
which together with checkpointing gives exactly-once semantics across restarts.
"""
