"""Structured Streaming jobs that incrementally update stored tables.

Feed rows can arrive days late and must still be processed, so no job sets a watermark. Per-security and per-date
aggregates use Spark's state store; aggregates that grow with history use date-partitioned tables instead.
Every job returns an unstarted ``DataStreamWriter``: the caller sets the trigger and checkpoint location.
"""
