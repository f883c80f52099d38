"""Structured Streaming jobs.

Each ``start_...`` function starts a query and returns it. The corresponding ``(spark, data_dir)`` entry point runs
that query over a stored table until all input is processed, and returns the output.

Topics are ordered only within a partition, and partition lag is unbounded. A watermark would silently drop rows from
a lagging partition, so these jobs do not use one. Results are independent of arrival order and batch boundaries.
"""
