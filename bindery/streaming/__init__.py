"""Structured Streaming versions of the log-driven jobs.

Each stream reads a folder of Parquet log files as they arrive (explicit schema,
progress in a checkpoint) and handles every micro-batch with ``foreachBatch``.  State
that must outlive a batch is written as a marked version (``sources.versioned``)
named after the batch id, so a batch that is retried after a stop is recognised and
skipped: nothing is applied twice and nothing is skipped.

Logs arrive roughly in seq order, with a bounded lateness measured in ``ts``.  Order
dependent streams hold commands back until no earlier command can still arrive
(``ts`` older than the newest ``ts`` seen minus the lateness), then apply them in
seq order.  What is still held back is part of the state and is applied when the
current result is read.
"""
