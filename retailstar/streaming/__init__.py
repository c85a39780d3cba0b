"""Continuous versions of the fact load and the revenue aggregates.

Sales lines arrive as files in a landing folder.  Each job is a Structured
Streaming query with a checkpoint on shared storage, so a stopped or
failed query resumes where it left off: the fact load appends through the
file sink's commit log (exactly once), and the aggregates keep their
running state in the state store and republish the full result after
every micro-batch.  No watermark is set: a late line, however late,
updates its own month or day, and the state stays small (one row per month,
or per region and day).
"""

from retailstar.streaming.jobs import (
    arriving_sales,
    read_result,
    start_daily_region_revenue,
    start_fact_load,
    start_monthly_revenue,
)

__all__ = [
    "arriving_sales",
    "read_result",
    "start_daily_region_revenue",
    "start_fact_load",
    "start_monthly_revenue",
]
