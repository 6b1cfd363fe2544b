"""Structured Streaming jobs that keep logs, the star schema and live tables up to date.

Events can arrive months late and must never be dropped, so these jobs do not use watermarks.
State is stored on disk in RocksDB, and each micro-batch writes only the rows that changed.
"""
