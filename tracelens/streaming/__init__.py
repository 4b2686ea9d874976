"""Structured Streaming jobs.

Sources are landing folders read with ``spark.readStream`` (files are taken
in arrival order). Sinks are ``foreachBatch`` handlers that write each
micro-batch's output under ``<table>/batch_id=<n>/attempt=<id>``: a batch that
is re-run after a failure writes a new attempt with the same rows, and
readers keep one attempt per batch, so restarts neither lose nor repeat rows
and no earlier output is ever deleted. Progress lives in the query's
checkpoint folder under the shared ``spark.checkpoint.dir``.
"""
