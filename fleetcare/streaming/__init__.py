"""Structured Streaming jobs over the trace and the access log.

Each job reads its table as a file stream with a declared schema, keeps its state in the
checkpoint folder and writes to a sink that survives restarts: Spark's file sink (exactly
once through its commit log) or a ``TableStore`` table merged per micro-batch by key, which
is idempotent when a batch is replayed after a restart.
"""
