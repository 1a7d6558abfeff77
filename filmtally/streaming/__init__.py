"""Incremental (Structured Streaming) forms of the rating and tag queries.

:mod:`filmtally.streaming.jobs` starts the streaming queries and reads their
results; :mod:`filmtally.streaming.tables` holds the batch-keyed storage
layouts that make ``foreachBatch`` outputs exactly-once.
"""
