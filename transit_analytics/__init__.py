"""Spark analytics for a city bus network.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune, push down and plan it for a whole
network at once.  Jobs in :mod:`transit_analytics.plans` and
:mod:`transit_analytics.streaming` read a folder of network tables and run the
operators end to end; ``python -m transit_analytics --list`` shows them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas", "session"]
