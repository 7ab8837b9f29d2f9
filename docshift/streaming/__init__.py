"""Structured Streaming jobs: the change feed and the raw export read as streams.

Every job is checkpointed, runs with ``availableNow`` (all data present at
start, then stop) or any other trigger, and can be stopped and restarted at
any point: sinks are either exactly-once file sinks or ``foreachBatch``
functions whose effect does not change when a batch is replayed.
"""
