"""Structured Streaming jobs over append-only landing folders.

Each job reads its landing folder with the file source (new files become micro-batches)
and processes batches with ``foreachBatch``. Every batch writes only partitions named by
its batch id or by buckets it touches, with dynamic partition overwrite, so a batch that
is replayed after a restart from the checkpoint rewrites the same partitions with the
same rows: the results are exactly-once even though ``foreachBatch`` is at-least-once.
"""
