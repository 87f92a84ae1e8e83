"""Structured Streaming versions of the ingest, rate, merge, scoring and lookup jobs.

Every job reads files as they land in a folder, keeps its progress in a
checkpoint folder so a restarted query resumes where it stopped, and
writes each micro-batch with ``foreachBatch`` using the same DataFrame
operators as the batch jobs. Writes are idempotent: a micro-batch that is
replayed after a failure replaces what its first attempt wrote (partition
overwrite keyed by the delivered file or the batch id) instead of adding
to it. No watermark is used, so late files are always taken in full.
"""
