"""Structured Streaming jobs over the append-only click landing folder.

Every job keeps its progress (source offsets and aggregation state) in a
checkpoint location, so a stopped and restarted job neither skips nor
double-counts input.  Results are written with ``foreachBatch`` in a way that
is safe to replay: a micro-batch that is retried after a failure rewrites
exactly what its first attempt wrote.
"""
