"""Structured Streaming versions of the jobs.

Each job takes a warehouse and a streaming DataFrame and returns a `DataStreamWriter` with its checkpoint set; the
caller picks the trigger and starts it.

Late rows are never dropped, so there are no watermarks, and Spark's state store could never evict anything.
State that grows over time is therefore kept in tables partitioned by day, and each micro-batch reads only the
partitions it affects. After a restart Spark replays the last micro-batch with the same epoch ID. Every job is
idempotent, so reprocessing a micro-batch produces the same tables.
"""
