"""Streaming jobs that incrementally update tables from files, results, quotes and race cards.

Corrections can arrive arbitrarily late, so no watermark could evict state without dropping data.
State is therefore stored in keyed tables in the job's output directory rather than on the executors,
and each micro-batch runs as a batch job over the affected keys. Commits are idempotent: each records
its batch ID and is skipped on replay. To resume a stopped job with exactly-once results, run it
again with the same ``output``.

By default, a job processes all available input and returns its table. Set ``every`` to a trigger
interval, such as ``"1 minute"``, to keep it running.
"""
