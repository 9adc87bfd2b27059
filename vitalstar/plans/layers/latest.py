"""Deduplicate to the latest report per facility and month, so corrections are not double-counted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from vitalstar.functions.numbers import total
from vitalstar.functions.periods import month_key
from vitalstar.operators.groups import latest_per_key
from vitalstar.plans.layers.silver import read_silver, screened, with_silver_measures
from vitalstar.plans.warehouse import MONTH_PARTITION_COLUMNS, Warehouse
from vitalstar.schema import ARRIVAL_ORDER, FACILITY, SILVER_REPORT_SCHEMA
from vitalstar.sources.scratch import materialize
from vitalstar.sources.store import Table
from vitalstar.sources.tables import read_reports

FACILITY_MONTH = (FACILITY, "periode_date")


def arrival_order_columns(reports_df: DataFrame) -> list[str]:
    """Return the available lineage columns that order reports from oldest to newest."""
    available_cols = set(reports_df.columns)
    return [name for name in ARRIVAL_ORDER if name in available_cols]


def latest(silver_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest report per facility-month, with a ``versions`` count.

    Unused columns are pruned before the shuffle. All values come from the latest row, even nulls.
    """
    order_cols = arrival_order_columns(silver_df)
    projected_df = silver_df.select(
        *dict.fromkeys((*FACILITY_MONTH, *order_cols, *columns))
    )
    return latest_per_key(
        projected_df, FACILITY_MONTH, order_cols, count("*").alias("versions")
    )


def collect_month_keys(silver_df: DataFrame) -> list[int]:
    """Collect the sorted, distinct month keys. The period format limits these to a few thousand."""
    return sorted(key for (key,) in silver_df.select(month_key()).distinct().collect())


def upsert_latest(table: Table, updates_df: DataFrame, months: Sequence[int]) -> None:
    """Upsert silver rows into ``table``, keeping the latest report per facility-month.

    Only the affected ``months`` are rewritten. The upsert is idempotent and independent of
    batch order.
    """
    columns = list(table.layout)
    table.merge_into(
        month_key().isin(list(months)),
        lambda existing_df: latest(
            existing_df.unionByName(updates_df.select(*columns)), columns
        ),
    )


def upsert_deduplicated(
    table: Table, updates_df: DataFrame, months: Sequence[int]
) -> None:
    """Upsert like :func:`upsert_latest`, for input already deduplicated by facility-month.

    Each key has at most two rows, so deduplication and the write can share a single shuffle.
    """
    columns = list(table.layout)

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            updates_df.select(*columns)
        ).repartitionByRange(*MONTH_PARTITION_COLUMNS, FACILITY)
        return latest_per_key(
            combined_df,
            (*MONTH_PARTITION_COLUMNS, *FACILITY_MONTH),
            arrival_order_columns(combined_df),
        )

    table.merge_into(month_key().isin(list(months)), merge_updates, arranged=True)


def drop_superseded(
    table: Table, updates_df: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Drop rows of a deduplicated batch whose facility-month has a later report in ``table``."""
    arrival_order = struct(*ARRIVAL_ORDER)
    existing_df = table.read().filter(month_key().isin(list(months)))
    existing_df = existing_df.select(
        *FACILITY_MONTH, arrival_order.alias("known_arrival")
    )
    joined_df = updates_df.join(existing_df, list(FACILITY_MONTH), "left")
    is_superseded = (col("known_arrival") > arrival_order).eqNullSafe(True)
    return joined_df.filter(~is_superseded).drop("known_arrival")


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report and the number of versions for each facility and month."""
    output_cols = (
        "region",
        "district_sanitaire",
        "deces_maternels_total",
        "total_deces_neonatals",
    )
    latest_df = latest(read_silver(spark, data_dir), output_cols)
    return latest_df.select(
        *FACILITY_MONTH, "report_id", "ingestion_timestamp", *output_cols, "versions"
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, rejected, superseded and live reports for each source file."""
    source_file = coalesce("source_file", lit("unknown"))
    raw_df = read_reports(spark, data_dir).withColumn("source_file", source_file)
    tracked_cols = ("source_file", "total_deces_neonatals")
    required_cols = (
        "reason",
        *FACILITY_MONTH,
        *arrival_order_columns(raw_df),
        *tracked_cols,
    )
    reports_df = materialize(
        with_silver_measures(screened(raw_df)).select(*required_cols), "screened"
    )
    received_stats_df = reports_df.groupBy("source_file").agg(
        count("*").alias("rows_received"),
        count("reason").alias("rows_rejected"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    live_stats_df = (
        latest(reports_df.filter("reason IS NULL"), tracked_cols)
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_live"),
            F.sum("total_deces_neonatals").alias("live_deces_neonatals"),
        )
    )
    return (
        received_stats_df.join(live_stats_df, "source_file", "left")
        .fillna(0, ["rows_live", "live_deces_neonatals"])
        .selectExpr(
            "source_file",
            "rows_received",
            "rows_rejected",
            "rows_received - rows_rejected - rows_live AS rows_superseded",
            "rows_live",
            "live_deces_neonatals",
            "first_ingested",
            "last_ingested",
        )
    )


def late_report_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Build the monthly table from reports ingested before ``cutoff``, then upsert the late ones.

    Returns before and after totals for each month, and whether its partition was rewritten.
    """
    silver_df = read_silver(spark, data_dir)
    silver_df = silver_df.select(
        *arrival_order_columns(silver_df), *SILVER_REPORT_SCHEMA
    )
    is_on_time = col("ingestion_timestamp") < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    table = Warehouse(spark, warehouse_dir).table(
        "monthly_reports", dict(silver_df.dtypes), MONTH_PARTITION_COLUMNS
    )
    table.replace(latest(silver_df.filter(is_on_time), silver_df.columns))
    before_df = table.read()
    late_df = materialize(silver_df.filter(~is_on_time), "late-reports")
    affected_months = collect_month_keys(late_df)
    upsert_latest(table, late_df, affected_months)
    changes_df = _monthly_changes(before_df, table.read())
    return changes_df.withColumn("rewritten", month_key().isin(affected_months)).drop(
        *MONTH_PARTITION_COLUMNS
    )


def _monthly_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare monthly row counts and neonatal deaths between two latest-report snapshots."""
    report_version = struct(*arrival_order_columns(after_df))
    previous_df = before_df.select(
        *FACILITY_MONTH,
        report_version.alias("earlier_report"),
        col("total_deces_neonatals").alias("earlier_deaths"),
    )
    return (
        after_df.join(previous_df, list(FACILITY_MONTH), "left")
        .groupBy("periode_date", *MONTH_PARTITION_COLUMNS)
        .agg(
            count("earlier_report").alias("rows_before"),
            count("*").alias("rows_after"),
            count_if(col("earlier_report") != report_version).alias("rows_replaced"),
            total("earlier_deaths").alias("deces_before"),
            F.sum("total_deces_neonatals").alias("deces_after"),
        )
    )
