"""Structured Streaming jobs that keep the warehouse up to date as files arrive.

Each module has a ``start_...`` function that takes a stream and returns the running query, and a
``(spark, data_dir)`` job that processes all available input and returns the resulting table.
Reports may arrive arbitrarily late, so no query uses a watermark to drop late data.
"""

from vitalstar.streaming.alerts import stream_run_check_join
from vitalstar.streaming.dedup import stream_dedup_reports
from vitalstar.streaming.incremental import (
    stream_incremental_load,
    stream_workbook_ingest,
)
from vitalstar.streaming.live_figures import stream_live_kpis, stream_quality_metrics

__all__ = [
    "stream_dedup_reports",
    "stream_incremental_load",
    "stream_live_kpis",
    "stream_quality_metrics",
    "stream_run_check_join",
    "stream_workbook_ingest",
]
