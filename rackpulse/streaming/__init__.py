"""Structured Streaming jobs. Each can be stopped at any time and restarted without data loss or duplicates.

Each job has a `start_...` function that takes its source and a `StreamJob`, a function that opens its
output, and a query `name(spark, archive)` that replays an archived day through it. Jobs that buffer rows
while waiting for later messages also have a `finish_...` function, which flushes them at the end of a log.
"""
