"""Structured Streaming jobs that keep tables up to date from live feeds.

Bookings can arrive months late and none may be dropped, so no watermark can ever close a window.
Spark's stateful operators would accumulate unbounded state and send all rows of a hot key to one
task. These jobs keep their state in the tables they maintain instead, so each micro-batch reads
only the affected partitions, if any, and is idempotent on replay.
"""
