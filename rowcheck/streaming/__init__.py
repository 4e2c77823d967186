"""Continuous validation with Structured Streaming.

Streams read files as they land in a folder (``landing_stream``). Outputs are
made exactly-once in one of two ways: per-micro-batch folders written by
``foreachBatch`` and replaced if a batch is replayed after a stop, or
state-store aggregations whose running values are checkpointed. Every job
takes a checkpoint folder, so a restart resumes from the last committed batch.
"""
