"""Incremental loads of the geography, time and cause dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from vitalstar.functions.periods import day_attributes
from vitalstar.operators import merge
from vitalstar.operators.columns import conform_to_schema, named
from vitalstar.operators.constraints import require_unique
from vitalstar.operators.groups import latest_per_key
from vitalstar.plans.layers.latest import arrival_order_columns, collect_month_keys
from vitalstar.plans.layers.silver import (
    get_location_columns,
    read_staged_silver,
    with_standard_areas,
)
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import (
    ALL_CAUSES,
    AREA_COLUMNS,
    CAUSE_LABELS,
    FACILITY,
    LOCATION_COLUMNS,
    TABLE_SCHEMAS,
)
from vitalstar.session import run_concurrently
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import literal_rows

_FACILITY_SCHEMA = {
    name: TABLE_SCHEMAS["geo_dimension"][name]
    for name in (*LOCATION_COLUMNS, "code_formation", "latitude", "longitude")
}
_FACILITY_MOVE_SCHEMA = {"geo_key": "bigint", FACILITY: "string", "batch_id": "string"}


def filter_current_versions(geography: DataFrame) -> DataFrame:
    """Return the current version of each facility."""
    return geography.filter("is_current")


def get_latest_facilities(silver_df: DataFrame) -> DataFrame:
    """Return each facility's location from its latest report, using ``geo_id`` as its code."""
    order_cols = ["periode_date", *arrival_order_columns(silver_df)]
    latest_df = latest_per_key(
        silver_df.select(*get_location_columns(silver_df), *order_cols),
        [FACILITY],
        order_cols,
    )
    facilities_df = with_standard_areas(latest_df).withColumnRenamed(
        "geo_id", "code_formation"
    )
    return conform_to_schema(facilities_df, _FACILITY_SCHEMA)


def _with_new_keys(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Assign surrogate keys above every key in use, so new rows never match orphaned facts."""
    tables = (warehouse.geography, *warehouse.facts.values())
    max_keys = run_concurrently(
        warehouse.spark, *[partial(table.greatest, "geo_key") for table in tables]
    )
    return merge.with_surrogate_key(df, "geo_key", [FACILITY], above=max(max_keys))


def _check_one_current_row(geography: DataFrame) -> None:
    require_unique(filter_current_versions(geography), [FACILITY])


def insert_new_facilities(warehouse: Warehouse, silver_df: DataFrame, run: Run) -> None:
    """Insert a current geography row for each facility without one. Existing rows are unchanged."""
    existing_df = warehouse.geography.read()
    new_df = merge.anti_join(
        filter_current_versions(existing_df),
        get_latest_facilities(silver_df),
        [FACILITY],
    )
    if warehouse.geography.has_own_copy():
        # Most batches have no new facilities, in which case the dimension is not rewritten.
        new_df = materialize(new_df, "unknown-facilities")
        if new_df.isEmpty():
            return
    new_versions_df = new_df.withColumns(
        {**merge.scd2_validity_columns(run.day), "version_no": lit(1)}
    )
    updated_df = existing_df.unionByName(_with_new_keys(warehouse, new_versions_df))
    warehouse.geography.replace(updated_df, _check_one_current_row)


def apply_facility_changes(
    warehouse: Warehouse, silver_df: DataFrame, run: Run
) -> None:
    """Like :func:`insert_new_facilities`, but also add an SCD2 version for each facility that moved.

    The ``facility_moves`` table records the rows expired by each batch.
    """
    existing_df = warehouse.geography.read()
    changes_df = merge.detect_scd2_changes(
        existing_df, get_latest_facilities(silver_df), FACILITY, AREA_COLUMNS, run.day
    )
    new_versions_df = materialize(
        _with_new_keys(warehouse, changes_df), "opened-versions"
    )
    expired_df = filter_current_versions(existing_df).join(
        new_versions_df, FACILITY, "left_semi"
    )
    moves_table = warehouse.batches("facility_moves", _FACILITY_MOVE_SCHEMA)
    moves_table.append(
        expired_df.withColumn("batch_id", lit(run.batch_id)), run.batch_id
    )
    updated_df = merge.apply_scd2_changes(
        existing_df, new_versions_df, FACILITY, run.day
    )
    warehouse.geography.replace(updated_df, _check_one_current_row)


def insert_new_months(warehouse: Warehouse, date_keys: Sequence[int]) -> None:
    """Insert a time dimension row for each date key that is not already present."""
    key_rows = [{"key": str(key)} for key in date_keys]
    keys_df = literal_rows(warehouse.spark, key_rows, {"key": "string"})
    dates_df = keys_df.select(*named(day_attributes(to_date("key", "yyyyMMdd"))))
    warehouse.time.replace(
        merge.insert_if_absent(warehouse.time.read(), dates_df, ["date_key"])
    )


def insert_new_causes(warehouse: Warehouse) -> None:
    """Insert the reporting form's causes and the all-causes member if they are missing."""
    causes_table = warehouse.causes
    labels = {**CAUSE_LABELS, ALL_CAUSES: "Toutes causes"}
    max_key = causes_table.greatest("cause_key")
    cause_rows = [
        {
            "cause_key": max_key + position,
            "code_cause": code,
            "nom_cause": label,
            "ordre_affichage": position,
            "est_actif": True,
        }
        for position, (code, label) in enumerate(labels.items(), start=1)
    ]
    standard_causes_df = literal_rows(warehouse.spark, cause_rows, causes_table.layout)
    updated_df = merge.insert_if_absent(
        causes_table.read(), standard_causes_df, ["code_cause"]
    )
    causes_table.replace(updated_df, partial(require_unique, keys=["code_cause"]))


def geo_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Insert new facilities into the geography dimension with new surrogate keys."""
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    insert_new_facilities(warehouse, read_staged_silver(spark, data_dir), run)
    return warehouse.geography.read()


def geo_dimension_scd2(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load geography as SCD Type 2: expire a moved facility's current version and insert a new one."""
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    apply_facility_changes(warehouse, read_staged_silver(spark, data_dir), run)
    return warehouse.geography.read()


def time_dimension_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the reported months into the time dimension, skipping those already present."""
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    insert_new_months(
        warehouse, collect_month_keys(read_staged_silver(spark, data_dir))
    )
    return warehouse.time.read()
