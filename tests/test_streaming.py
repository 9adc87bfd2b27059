"""Tests for streaming jobs, covering restarts, late data and micro-batch replay."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_check, delivery, make_job_run, report, write_table
from tests.support.workbooks import build_report_workbook
from vitalstar import streaming
from vitalstar.plans.layers import bronze_load
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import AGE_BAND_COLUMNS
from vitalstar.sources.tables import read_table
from vitalstar.streaming.dedup import drop_duplicate_reports
from vitalstar.streaming.incremental import start_workbook_ingest
from vitalstar.streaming.runner import arrivals, start, read_delivery_stream

EARLY_BAND = AGE_BAND_COLUMNS[0]


class StreamingHarness:
    """Manages the landing directory and target warehouse for a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark, self.inbox = spark, folder / "inbox"
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))

    def land(self, table_name, *rows):
        folder = self.inbox / f"{table_name}.parquet"
        write_table(folder / f"{len(list(folder.glob('*')))}.parquet", table_name, rows)

    def catch_up(self, job):
        return job(self.spark, str(self.inbox), self.warehouse.folder)

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after the batch's writes."""
        (commits_dir,) = Path(self.warehouse.folder).glob("_checkpoints/*/commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in commits_dir.glob(f"*{last_commit.name}*"):
            path.unlink()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_incremental_load_keeps_latest_report_across_restarts(feed):
    feed.land(
        "raw_reports",
        report(5, **{EARLY_BAND: "5"}),
        report(6, "Poste B", **{EARLY_BAND: "6"}),
    )
    feed.catch_up(streaming.stream_incremental_load)
    feed.land(
        "raw_reports",
        report(1, **{EARLY_BAND: "1"}),
        report(7, "Poste B", **{EARLY_BAND: "7"}),
        report(8, periode=None),
    )
    feed.catch_up(streaming.stream_incremental_load)
    feed.lose_last_commit()
    facts_df = feed.catch_up(streaming.stream_incremental_load)

    deaths = collect_sorted_rows(facts_df, "formation_sanitaire", "total_deces")
    assert deaths == [("Centre Alpha", 5), ("Poste B", 7)]
    assert collect_sorted_rows(feed.warehouse.quarantine.read(), "report_id") == [(8,)]
    metric_columns = (
        "records_inserted",
        "records_updated",
        "records_superseded",
        "records_failed",
    )
    assert collect_sorted_rows(feed.warehouse.runs.read(), *metric_columns) == [
        (0, 1, 1, 1),
        (2, 0, 0, 0),
    ]


def test_single_file_is_streamed_once_in_multiple_batches(spark, sample_dir, feed):
    counts = [
        streaming.stream_dedup_reports(spark, sample_dir, feed.warehouse.folder).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0
    assert (
        len(list(Path(feed.warehouse.folder).glob("_checkpoints/dedup/commits/[0-9]*")))
        == 3
    )


def test_each_delivery_is_ingested_exactly_once(feed):
    content = build_report_workbook([report(1, **{EARLY_BAND: "2"}), report(2, None)])
    feed.land("report_workbooks", delivery(1, content), delivery(2, b"not a workbook"))
    feed.catch_up(streaming.stream_workbook_ingest)
    feed.lose_last_commit()
    feed.land("report_workbooks", delivery(3, content))
    assert collect_sorted_rows(feed.catch_up(streaming.stream_workbook_ingest)) == [
        (1, "success", 2, 1, 1, 2),
        (2, "failure", 0, 0, 0, 0),
        (3, "success", 2, 1, 1, 2),
    ]
    assert collect_sorted_rows(
        feed.warehouse.read("unreadable_workbooks"), "file_id"
    ) == [(2,)]


def test_running_ingest_picks_up_new_files_regardless_of_mtime(feed, tmp_path):
    feed.inbox.mkdir()
    deliveries_df = read_delivery_stream(feed.spark, str(feed.inbox))
    query = start_workbook_ingest(deliveries_df, feed.warehouse, every="1 second")
    try:
        for year in (2025, 2005):
            file, mtime = (
                tmp_path / f"{year}.xlsx",
                datetime(year, 7, 1, tzinfo=UTC).timestamp(),
            )
            file.write_bytes(build_report_workbook([report(1)]))
            os.utime(file, (mtime, mtime))
            file.rename(feed.inbox / file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    ingestion_times = collect_sorted_rows(
        feed.warehouse.silver.read(), "ingestion_timestamp"
    )
    assert ingestion_times == [(datetime(2005, 7, 1),), (datetime(2025, 7, 1),)]


def test_dedup_drops_late_duplicate_but_keeps_correction(feed):
    feed.land("raw_reports", report(1))
    feed.catch_up(streaming.stream_dedup_reports)
    feed.lose_last_commit()
    duplicate = report(
        2, " centre ALPHA", ingestion_timestamp=datetime(2031, 1, 1), deces_geu="0.0"
    )
    feed.land("raw_reports", duplicate, report(3, deces_geu="1"))
    assert collect_sorted_rows(
        feed.catch_up(streaming.stream_dedup_reports), "report_id"
    ) == [(1,), (3,)]


def test_dedup_uses_partial_aggregation_without_python_udfs(spark, data_dir, capsys):
    reports = [report(n, deces_geu=str(n if n % 3 else 0)) for n in range(90)]
    deduplicated_df = drop_duplicate_reports(
        read_table(spark, data_dir(raw_reports=reports), "raw_reports")
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Python" not in plan and "Arrow" not in plan
    assert sorted(collect_sorted_rows(deduplicated_df, "report_id")) == [
        (n,) for n in range(90) if n % 3 or not n
    ]


@pytest.mark.parametrize("source", ["single file", "warehouse"])
def test_restart_picks_up_new_rows_from_file_or_warehouse(feed, tmp_path, source):
    folder = feed.inbox if source == "single file" else tmp_path / "tables"
    for num_reports in (1, 3, 3):
        write_table(
            folder / "raw_reports.parquet",
            "raw_reports",
            map(report, range(num_reports)),
        )
        if source == "warehouse":
            bronze_load(feed.spark, str(folder), str(feed.inbox))
        assert collect_sorted_rows(
            feed.catch_up(streaming.stream_quality_metrics), "reports"
        ) == [(num_reports,)]


def test_micro_batch_size_is_limited_by_max_bytes(feed):
    for report_id in range(12):
        feed.land("raw_reports", report(report_id))
    max_bytes = 2 * max(file.stat().st_size for file in feed.inbox.glob("*/*.parquet"))
    batch_sizes = []
    stream = arrivals(
        feed.warehouse, str(feed.inbox), "raw_reports", max_bytes=max_bytes
    )
    query = start(
        stream,
        feed.warehouse,
        "sizes",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert batch_sizes == [2] * 6


def test_superseded_report_is_removed_from_region_total(feed):
    feed.land(
        "raw_reports", report(2, **{EARLY_BAND: "2"}), report(3, periode="Mai 2024")
    )
    feed.catch_up(streaming.stream_live_kpis)
    feed.lose_last_commit()
    feed.land(
        "raw_reports",
        report(4, region="Sud", **{EARLY_BAND: "4"}),
        report(1, **{EARLY_BAND: "1"}),
    )
    assert collect_sorted_rows(feed.catch_up(streaming.stream_live_kpis)) == [
        ("Nord", date(2024, 5, 1), 1, 0, 0, 0),
        ("Sud", date(2024, 3, 1), 1, 0, 0, 4),
    ]


def test_late_report_is_counted_in_its_hourly_window(feed):
    feed.land(
        "raw_reports", report(1), report(2, ingestion_timestamp=datetime(2026, 1, 1))
    )
    feed.catch_up(streaming.stream_quality_metrics)
    feed.lose_last_commit()
    feed.land("raw_reports", report(3, None, periode="?"))
    hourly_df = feed.catch_up(streaming.stream_quality_metrics)
    assert collect_sorted_rows(
        hourly_df, "hour_start", "reports", "bad_periods", "validity_ratio"
    ) == [
        (datetime(2024, 4, 5), 2, 1, 0.5),
        (datetime(2026, 1, 1), 1, 0, 1.0),
    ]


def test_checks_join_to_runs_regardless_of_arrival_order(feed):
    feed.land("load_runs", make_job_run("early"))
    feed.land(
        "quality_checks", make_check("waits", "late"), make_check("at once", "early")
    )
    feed.catch_up(streaming.stream_run_check_join)
    feed.lose_last_commit()
    feed.land("load_runs", make_job_run("late"))
    feed.land("quality_checks", make_check("follows", "early"))
    alerts_df = feed.catch_up(streaming.stream_run_check_join)
    assert collect_sorted_rows(alerts_df, "check_id", "run_id") == [
        ("at once", "early"),
        ("follows", "early"),
        ("waits", "late"),
    ]
