"""Streaming aggregates over raw reports: regional death totals and hourly data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if
from pyspark.sql.streaming import StreamingQuery

from vitalstar.functions.periods import date_key, hour_start, month_key
from vitalstar.operators.cleaning import period_in
from vitalstar.operators.constraints import any_null
from vitalstar.plans.layers.bronze import filled_cells
from vitalstar.plans.layers.latest import (
    FACILITY_MONTH,
    arrival_order_columns,
    upsert_latest,
    collect_month_keys,
)
from vitalstar.plans.layers.silver import to_silver
from vitalstar.plans.warehouse import MONTH_PARTITION_COLUMNS, Warehouse
from vitalstar.schema import RAW_LOCATION_COLUMNS, SOURCE_SCHEMA
from vitalstar.sources.store import Table
from vitalstar.streaming.runner import arrivals, start

# Maps each aggregate column to the silver column it sums.
_TOTAL_SOURCES = {
    "deces_maternels": "deces_maternels_total",
    "deces_audites": "deces_maternels_audites",
    "deces_neonatals": "total_deces_neonatals",
}


def regional_totals(warehouse: Warehouse) -> Table:
    """Return the table of deaths by region and month maintained by the streaming query."""
    count_types = dict.fromkeys(("facilities", *_TOTAL_SOURCES), "bigint")
    return warehouse.table(
        "live_totals", {"region": "string", "periode_date": "date", **count_types}
    )


def start_live_totals(
    reports_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain regional totals from a raw report stream, using the latest per facility and month.

    Months affected by a batch are recomputed from the latest stored records, not incremented.
    This drops superseded reports from their region's total and keeps batch replays idempotent.
    """
    silver_df = to_silver(reports_df)
    required_columns = (
        *FACILITY_MONTH,
        *arrival_order_columns(silver_df),
        "region",
        *_TOTAL_SOURCES.values(),
        *MONTH_PARTITION_COLUMNS,
    )
    updates_df = silver_df.select(*required_columns)
    latest_table = warehouse.table(
        "live_winners", dict(updates_df.dtypes), MONTH_PARTITION_COLUMNS
    )
    totals_table = regional_totals(warehouse)

    def update_totals(batch_df: DataFrame, batch_id: str) -> None:
        try:
            month_keys = collect_month_keys(batch_df.persist())
            upsert_latest(latest_table, batch_df, month_keys)
        finally:
            batch_df.unpersist()
        sum_exprs = [
            F.sum(column).alias(name) for name, column in _TOTAL_SOURCES.items()
        ]
        affected_groups = (
            latest_table.read()
            .filter(month_key().isin(month_keys))
            .groupBy("region", "periode_date")
        )
        unaffected_df = totals_table.read().filter(
            ~date_key("periode_date").isin(month_keys)
        )
        totals_table.replace(
            unaffected_df.unionByName(
                affected_groups.agg(count("*").alias("facilities"), *sum_exprs)
            )
        )

    return start(updates_df, warehouse, "live_totals", update_totals, every=every)


def stream_live_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the regional death counts, with corrections replacing earlier reports."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_live_totals(
        arrivals(warehouse, data_dir, "raw_reports"), warehouse
    ).awaitTermination()
    return regional_totals(warehouse).read()


def hourly_quality(reports_df: DataFrame) -> DataFrame:
    """Compute raw report completeness and validity by ingestion hour (batch or streaming)."""
    return reports_df.groupBy(
        hour_start("ingestion_timestamp").alias("hour_start")
    ).agg(
        count("*").alias("reports"),
        count_if(period_in("periode").isNull()).alias("bad_periods"),
        (avg(filled_cells()) / len(SOURCE_SCHEMA)).alias("completeness_ratio"),
        avg((~any_null(RAW_LOCATION_COLUMNS)).cast("int")).alias("validity_ratio"),
    )


def start_hourly_quality(
    reports_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``hourly_quality`` table. The query state holds a few counters per hour."""
    metrics_df = hourly_quality(reports_df)
    table = warehouse.table("hourly_quality", dict(metrics_df.dtypes))
    table.create()

    def overwrite_metrics(batch_df: DataFrame, batch_id: str) -> None:
        table.replace(batch_df)

    return start(
        metrics_df,
        warehouse,
        "hourly_quality",
        overwrite_metrics,
        every=every,
        output_mode="complete",
    )


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all available reports and return hourly completeness and validity metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_hourly_quality(
        arrivals(warehouse, data_dir, "raw_reports"), warehouse
    ).awaitTermination()
    return warehouse.read("hourly_quality")
