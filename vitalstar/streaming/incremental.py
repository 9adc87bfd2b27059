"""Incremental streaming loads: raw reports into facts, workbooks into bronze and silver."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from vitalstar.plans.extraction.extract import extract, not_read_yet
from vitalstar.plans.layers.bronze import to_bronze
from vitalstar.plans.layers.silver import store_silver
from vitalstar.plans.loads.audit import finish_audited
from vitalstar.plans.loads.steps import BatchLoad, Journal
from vitalstar.plans.star.facts import NEONATAL, current_facts
from vitalstar.plans.star.joins import newborn_deaths
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import FACILITY
from vitalstar.settings import DEFAULT_RUN, Run, utc_now
from vitalstar.streaming.runner import arrivals, start, read_delivery_stream

INCREMENTAL_LOAD_JOB_NAME = "incremental_load"


def start_incremental_load(
    reports_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Load a stream of raw reports into silver, the dimensions and the neonatal facts.

    Each micro-batch runs the same steps as a daily batch and gets its own audit record.
    Reports are compared with the latest stored records, so an older one never overwrites a newer.
    """
    # Reports with a batch id come from a bronze table and may already have been loaded.
    may_be_loaded = "batch_id" in reports_df.columns

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        run = Run(clock(), batch_id)
        batch = BatchLoad(
            warehouse,
            run,
            lambda: to_bronze(batch_df, batch_id),
            may_repeat=may_be_loaded,
        )
        journal = Journal(warehouse, INCREMENTAL_LOAD_JOB_NAME, run)
        finish_audited(journal, lambda: journal.carry_out(batch.through_facts()))

    return start(
        reports_df, warehouse, INCREMENTAL_LOAD_JOB_NAME, load_batch, every=every
    )


def stream_incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load all available reports in micro-batches and return the neonatal facts."""
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    reports_df = arrivals(warehouse, data_dir, "raw_reports")
    start_incremental_load(
        reports_df, warehouse, clock=lambda: run.time
    ).awaitTermination()
    return current_facts(warehouse, NEONATAL).select(
        FACILITY,
        "date_key",
        "deces_0_6_jours",
        "deces_7_28_jours",
        newborn_deaths().alias("total_deces"),
        "deces_communaute",
        "taux_mortalite_neonatale",
    )


def start_workbook_ingest(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    legacy: bool = False,
) -> StreamingQuery:
    """Extract a stream of delivered workbooks into bronze and write the cleaned rows to silver."""

    def ingest_batch(workbooks_df: DataFrame, batch_id: str) -> None:
        run = Run(clock(), batch_id)
        extract(warehouse, not_read_yet(warehouse, workbooks_df), run, legacy=legacy)
        store_silver(warehouse, warehouse.bronze.read_batch(batch_id), run)

    return start(deliveries_df, warehouse, "workbook_ingest", ingest_batch, every=every)


def receipts(warehouse: Warehouse) -> DataFrame:
    """Return the extraction status, row counts and neonatal deaths for each ingested file."""
    bronze_stats_df = (
        warehouse.bronze.read().groupBy("file_id").agg(count("*").alias("bronze_rows"))
    )
    silver_stats_df = (
        warehouse.silver.read()
        .groupBy("file_id")
        .agg(
            count("*").alias("silver_rows"),
            F.sum("total_deces_neonatals").alias("deaths"),
        )
    )
    return (
        warehouse.receipts.read()
        .join(bronze_stats_df, "file_id", "left")
        .join(silver_stats_df, "file_id", "left")
        .fillna(0, ["bronze_rows", "silver_rows", "deaths"])
        .selectExpr(
            "file_id",
            "extraction_status",
            "bronze_rows",
            "silver_rows",
            "bronze_rows - silver_rows AS rejected_rows",
            "deaths AS deces_neonatals",
        )
    )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    source: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Ingest all available workbooks and return an ingestion summary for each file.

    Workbooks are read from ``data_dir`` unless ``source`` names a directory of spreadsheet files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if source:
        deliveries_df = read_delivery_stream(spark, source)
    else:
        deliveries_df = arrivals(warehouse, data_dir, "report_workbooks").withColumn(
            "feed", lit(0)
        )
    query = start_workbook_ingest(
        deliveries_df, warehouse, clock=lambda: run.time, legacy=legacy
    )
    query.awaitTermination()
    return receipts(warehouse)
