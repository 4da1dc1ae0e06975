"""Structured Streaming jobs over raw input rows.

Rows can arrive months late and none may be dropped, so no watermark could ever evict the state
of a streaming aggregation. State is therefore stored in partitioned tables, to which each
micro-batch appends only its own rows. Each job keeps its checkpoint in its own directory and can
be stopped and restarted without losing or double-counting rows.

``every`` is the trigger interval, such as ``"1 minute"``. If it is set, the job runs continuously;
otherwise it processes the available input and stops. ``period`` is the partition granularity:
monthly suits a few batches a day, and daily suits frequent batches from a large network.
"""
