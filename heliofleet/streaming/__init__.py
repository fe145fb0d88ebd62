"""Structured Streaming jobs that incrementally update tables as telemetry arrives.

Loggers deliver backlogs days late and no row may be dropped, so watermarks cannot be used to bound state. The jobs
therefore keep their state in day-partitioned Parquet tables instead of executor memory: a micro-batch reads only the
partitions it affects, and old partitions cost nothing until a late row arrives. Every write is idempotent, so a job
resumes from its checkpoint without losing or duplicating rows.
"""
