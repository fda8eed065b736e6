"""Incremental ingest and continuously maintained reports.

ingest  landed responses appended to the weather table as they arrive
live    daily reports kept current in day-partitioned tables
merge   idempotent per-day merge of one micro-batch into a table
"""
