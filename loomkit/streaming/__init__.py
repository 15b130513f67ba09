"""Structured Streaming jobs: sources, per-batch and running counts, keyed
state with expiry, checkpoints and message-log offsets.

A stream is delivered in logical batches. When the source carries the batch
number as a column (``batch_id``), operators key their per-batch work on it,
so their results do not depend on how many logical batches one trigger picks
up; otherwise the micro-batch id is the batch number.
"""
