"""Bronze layer: all raw reports as received, with lineage metadata."""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vitalstar.operators.columns import conform_to_schema, validate_schema
from vitalstar.operators.merge import anti_join
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import (
    BRONZE_SCHEMA,
    FACILITY,
    PROPORTIONS,
    SOURCE_SCHEMA,
    TABLE_SCHEMAS,
)
from vitalstar.sources.store import BatchTable
from vitalstar.sources.tables import read_table, spread


@cache
def filled_cells() -> Column:
    """Count a raw report's source columns that are neither null nor NaN, including blank strings."""
    column_exprs = [
        f"nanvl({name}, NULL)" if name in PROPORTIONS else name
        for name in SOURCE_SCHEMA
    ]
    return F.expr(" + ".join(f"int({expr} IS NOT NULL)" for expr in column_exprs))


def to_bronze(raw_df: DataFrame, batch_id: str) -> DataFrame:
    """Conform raw reports to the bronze schema, adding only a batch ID and completeness score."""
    completeness = filled_cells() / len(SOURCE_SCHEMA)
    enriched_df = raw_df.withColumns(
        {"batch_id": lit(batch_id), "data_quality_score": completeness}
    )
    return conform_to_schema(enriched_df, BRONZE_SCHEMA)


def filter_new_reports(reports_df: DataFrame, *tables: BatchTable) -> DataFrame:
    """Return the reports whose ``report_id`` is not in any of the given tables."""
    for table in filter(BatchTable.folders, tables):
        reports_df = anti_join(table.read(), reports_df, ["report_id"])
    return reports_df


def supplemental_batch_name(batch_id: str) -> str:
    """Generate a unique name for appending reports from :func:`filter_new_reports` to a batch."""
    return f"{batch_id}+{uuid.uuid4().hex}"


def bronze_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the raw reports to the bronze table, one batch per ingestion year.

    The load is incremental and idempotent: only reports that are not yet stored are appended.
    The latest batch is replayed to simulate a retry, which adds no rows.
    """
    source_df = read_table(spark, data_dir, "raw_reports", declared=False)
    validate_schema(source_df, list(TABLE_SCHEMAS["raw_reports"]))
    raw_df = read_table(spark, data_dir, "raw_reports")
    bronze = Warehouse(spark, warehouse_dir).bronze
    ingestion_ts = col("ingestion_timestamp")
    year_ranges_df = raw_df.groupBy(F.year(ingestion_ts)).agg(
        F.min(ingestion_ts).cast("string"), F.max(ingestion_ts).cast("string")
    )
    year_ranges = sorted(year_ranges_df.collect())
    reports_df = spread(raw_df, "report_id")
    for year, min_ts, max_ts in year_ranges + year_ranges[-1:]:
        # A range filter on the timestamp allows predicate pushdown; a filter on its year would not.
        year_filter = ingestion_ts.between(min_ts, max_ts)
        batch_id = f"batch_{year}"
        existing_df = bronze.read().filter(col("batch_id") == batch_id)
        new_df = anti_join(existing_df, reports_df.filter(year_filter), ["report_id"])
        if existing_df.isEmpty():
            bronze.append(to_bronze(reports_df.filter(year_filter), batch_id), batch_id)
        elif not new_df.isEmpty():
            bronze.append(
                to_bronze(new_df, batch_id), supplemental_batch_name(batch_id)
            )
    return bronze.read().select(
        "report_id",
        FACILITY,
        "periode",
        "source_file",
        "ingestion_timestamp",
        "batch_id",
        "data_quality_score",
    )
