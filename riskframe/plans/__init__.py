"""Runnable jobs: each takes a session and an input folder and returns a DataFrame.

An input folder holds the project's tables as ``<name>.parquet``: purchases,
ip_ranges, partner_feed and score_log.  Where a job has a reference SQL text
(a DuckDB statement over the same tables registered as views under their
names), it sits beside the job as a module constant ending in ``_SQL``.
"""
