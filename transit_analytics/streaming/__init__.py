"""Structured Streaming jobs that keep passes, buses, searches and screens current.

Each job reads a feed as a stream with its declared schema and merges every
micro-batch into a table with one version per batch.  Merges take maxima or add
events that were not stored before, so a batch that is retried after a failure,
or an event that is delivered again, changes nothing.
"""
