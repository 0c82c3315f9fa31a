"""Structured Streaming jobs over the request log and the archive listing.

Every job reads a landing folder of Parquet files as a file stream, keeps
its progress (and any aggregation state) in a checkpoint folder, and writes
each micro-batch with ``foreachBatch`` into a batch-keyed change log. A
replayed batch overwrites its own ``batch_id=N`` folder, so restarts after a
stop neither lose nor double output; the current table is the latest version
of each key across batches (:func:`tickwise.streaming.sinks.latest_per_key`).
"""
