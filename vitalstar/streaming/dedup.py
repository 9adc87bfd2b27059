"""Streaming deduplication that drops resubmitted reports and keeps corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import every, isnotnull, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from vitalstar.functions.periods import month_key
from vitalstar.functions.text import build_identifier
from vitalstar.operators.merge import union_all
from vitalstar.plans.layers.latest import collect_month_keys
from vitalstar.plans.layers.silver import to_silver
from vitalstar.plans.warehouse import MONTH_PARTITION_COLUMNS, Warehouse
from vitalstar.schema import (
    COUNT_COLUMNS,
    LOCATION_COLUMNS,
    RATE_SOURCES,
    SILVER_REPORT_SCHEMA,
)
from vitalstar.session import overridden
from vitalstar.sources.scratch import materialize
from vitalstar.sources.store import BatchTable
from vitalstar.streaming.runner import arrivals, start

# Silver rows that match on these columns are duplicates.
DEDUP_COLUMNS = ("geo_id", "periode_date", *COUNT_COLUMNS, *RATE_SOURCES)
# Reports take many times more space during a sort than on disk, so keep input splits small.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxRecordsPerFile": "250000",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def _content_hash() -> Column:
    return unhex(sha2(struct(*DEDUP_COLUMNS).cast("string"), 256))


def distinct_reports(warehouse: Warehouse) -> BatchTable:
    """Return the table of deduplicated reports and their content hashes."""
    schema = {"digest": "binary", "report_id": "bigint", **SILVER_REPORT_SCHEMA}
    generated = {
        "geo_id": build_identifier(*LOCATION_COLUMNS),
        "digest": _content_hash(),
    }
    return warehouse.batches(
        "distinct_reports", schema, MONTH_PARTITION_COLUMNS, **generated
    )


def drop_duplicate_reports(
    raw_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate reports by content, keeping the lowest ID. Uses map-side partial aggregation.

    Reports already in ``existing_df`` are excluded. Their hashes go through the same shuffle.
    """
    reports_df = to_silver(raw_df).select("report_id", *SILVER_REPORT_SCHEMA)
    existing_hash_dfs = []
    if existing_df is not None:
        reports_df = materialize(reports_df, "arrivals", compact=True)
        existing_hash_dfs = [
            existing_df.filter(month_key().isin(collect_month_keys(reports_df))).select(
                "digest"
            )
        ]
    report_struct = struct(*reports_df.drop("geo_id").columns).alias("copy")
    return (
        union_all(
            [
                reports_df.select(_content_hash().alias("digest"), report_struct),
                *existing_hash_dfs,
            ]
        )
        .groupBy("digest")
        .agg(F.min("copy").alias("first"), every(isnotnull("copy")).alias("unseen"))
        .filter("unseen")
        .select("digest", "first.*")
        .withColumn("geo_id", build_identifier(*LOCATION_COLUMNS))
        .select("digest", *reports_df.columns)
    )


def start_dedup(
    reports_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each distinct report in a stream of raw reports.

    Duplicates may arrive arbitrarily late. Instead of keeping streaming state, each micro-batch is
    compared with the stored hashes for the months it covers.
    """
    table = distinct_reports(warehouse)

    def append_new_reports(batch_df: DataFrame, batch_id: str) -> None:
        with overridden(batch_df.sparkSession, _SMALL_SPLIT_SETTINGS):
            table.append(drop_duplicate_reports(batch_df, table.read()), batch_id)

    return start(
        reports_df, warehouse, "dedup", append_new_reports, every=trigger_interval
    )


def stream_dedup_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate all available reports, keeping corrections."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_dedup(
        arrivals(warehouse, data_dir, "raw_reports"), warehouse
    ).awaitTermination()
    deduplicated_df = distinct_reports(warehouse).read()
    return deduplicated_df.select(
        "report_id",
        "geo_id",
        "periode_date",
        "deces_maternels_total",
        "total_deces_neonatals",
        "taux_mortalite_neonatale",
        "couverture_cpn1_trimestre1",
    )
