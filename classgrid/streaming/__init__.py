"""Structured Streaming jobs over a landing folder of delivered line files.

``jobs`` holds the jobs (meetings per room and day, year-band counts, the
quarantine, the latest-version section table, on-time line counts, the
incremental daily report); ``tables`` holds the idempotent sink writes.
"""
