"""Structured Streaming jobs: message screening and the incremental feed loads.

Each job processes micro-batches with ``foreachBatch`` and writes a batch's output into a
partition keyed by the batch id, so Spark's rerun of a batch after a failure replaces that
batch's output instead of adding to it; the checkpoint resumes the source where it stopped.
"""
