"""Validate what Parquet does not enforce: types, unique keys, foreign keys and check constraints."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from vitalstar.functions.numbers import null_to_zero
from vitalstar.functions.periods import date_key
from vitalstar.operators import constraints
from vitalstar.operators.constraints import (
    Rules,
    find_orphan_keys,
    require_no_violations,
    require_unique,
)
from vitalstar.operators.merge import union_all
from vitalstar.operators.profile import schema_info
from vitalstar.plans.layers.silver import read_silver
from vitalstar.plans.star.joins import StarSchema, newborn_deaths
from vitalstar.schema import (
    AREA_COLUMNS,
    FACILITY,
    FACT_GRAINS,
    KEY_DIMENSIONS,
    STAR_TABLES,
    TABLE_SCHEMAS,
)
from vitalstar.session import run_concurrently
from vitalstar.sources.tables import literal_rows, read_table

RUN_STATUSES = ("running", "success", "failed", "partial")

# A foreign key is (referencing table, key column, referenced table).
_ForeignKey = tuple[str, str, str]
FACT_FOREIGN_KEYS = [
    (t, key, KEY_DIMENSIONS[key]) for t, grain in FACT_GRAINS.items() for key in grain
]
AUDIT_FOREIGN_KEYS = [("quality_checks", "run_id", "load_runs")]


def _find_foreign_key_violations(
    star: StarSchema, foreign_keys: Iterable[_ForeignKey]
) -> DataFrame:
    return union_all(
        [
            find_orphan_keys(
                star.table(table), key, star.table(referenced_table)
            ).select(
                lit(table).alias("table_name"),
                lit(key).alias("column_name"),
                col(key).cast("string").alias("key_value"),
                "orphan_rows",
            )
            for table, key, referenced_table in foreign_keys
        ]
    )


def require_fact_integrity(star: StarSchema) -> None:
    """Raise if any fact table has duplicate keys or foreign keys missing from its dimensions."""
    run_concurrently(
        star.spark,
        lambda: require_no_violations(
            _find_foreign_key_violations(star, FACT_FOREIGN_KEYS),
            "Facts point to no dimension row",
        ),
        *[
            partial(require_unique, star.table(t), grain)
            for t, grain in FACT_GRAINS.items()
        ],
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in facts and quality checks that have no matching dimension row or run."""
    return _find_foreign_key_violations(
        StarSchema(spark, data_dir), FACT_FOREIGN_KEYS + AUDIT_FOREIGN_KEYS
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver keys that would violate the star schema's unique constraints if loaded as is.

    ``facility_month`` flags a facility-month reported more than once. ``facility_name`` flags a
    name found in more than one location; it has no month, so its ``date_key`` is zero.
    """
    month_cols = [FACILITY, "periode_date"]
    location_cols = [FACILITY, *AREA_COLUMNS]
    counts_df = (
        read_silver(spark, data_dir)
        .groupingSets([month_cols, location_cols], *month_cols, *AREA_COLUMNS)
        .agg(count("*").alias("reports"), F.min("report_id").alias("report_id"))
    )
    is_month_group = isnotnull("periode_date")
    return (
        counts_df.groupBy(
            when(is_month_group, "facility_month")
            .otherwise("facility_name")
            .alias("rule_name"),
            FACILITY,
            null_to_zero(date_key("periode_date")).alias("date_key"),
        )
        .agg(
            F.sum(when(is_month_group, col("reports")).otherwise(1)).alias(
                "occurrences"
            ),
            F.min("report_id").alias("first_report_id"),
        )
        .filter("occurrences > 1")
    )


def stored_table_rules() -> dict[str, Rules]:
    """Return the row-level check constraints of the stored tables, keyed by table name."""
    return {
        "geo_dimension": {
            "validity_ordered": col("expiration_date") < col("effective_date"),
            "coordinates_in_range": constraints.out_of_range("latitude", -90, 90)
            | constraints.out_of_range("longitude", -180, 180),
        },
        "time_dimension": {
            "calendar_in_range": constraints.invalid_calendar_fields(),
            "calendar_consistent": constraints.calendar_date_mismatch("date_jour"),
            "key_is_date": col("date_key") != date_key("date_jour"),
        },
        "neonatal_facts": {
            "keys_filled": constraints.any_null(FACT_GRAINS["neonatal_facts"]),
            "total_not_negative": newborn_deaths() < 0,
            "bands_not_negative": constraints.any_negative(
                ["deces_0_6_jours", "deces_7_28_jours"]
            ),
        },
        "maternal_facts": {
            "keys_filled": constraints.any_null(FACT_GRAINS["maternal_facts"]),
            "deaths_not_negative": constraints.any_negative(["nombre_deces"]),
        },
        "indicator_facts": {
            "keys_filled": constraints.any_null(FACT_GRAINS["indicator_facts"]),
            "coverage_is_percentage": constraints.out_of_range(
                "couverture_cpn1_trimestre1", 0, 100
            ),
            "completeness_is_percentage": constraints.out_of_range(
                "completude_donnees", 0, 100
            ),
        },
        "load_runs": {
            "status_in_set": constraints.not_in("run_status", RUN_STATUSES),
            "ends_after_start": col("end_time") < col("start_time"),
        },
    }


def warehouse_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each check constraint in the star schema and the run history."""
    return union_all(
        [
            constraints.check_rules(read_table(spark, data_dir, table), rules).select(
                lit(table).alias("table_name"), "*"
            )
            for table, rules in stored_table_rules().items()
        ]
    )


def warehouse_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each star table's actual schema with its declared schema and count nulls per column.

    ``finding`` is ``as_declared``, ``mistyped``, ``missing`` or ``extra``.
    """
    actual_df = union_all(
        [
            schema_info(read_table(spark, data_dir, table, declared=False)).withColumn(
                "table_name", lit(table)
            )
            for table in STAR_TABLES
        ]
    )
    schema = dict.fromkeys(("table_name", "column_name", "declared_type"), "string")
    columns = [
        (table, *column)
        for table in STAR_TABLES
        for column in TABLE_SCHEMAS[table].items()
    ]
    declared_df = literal_rows(
        spark, [dict(zip(schema, column)) for column in columns], schema
    )
    finding = (
        when(isnull("data_type"), "missing")
        .when(isnull("declared_type"), "extra")
        .when(col("data_type") != col("declared_type"), "mistyped")
        .otherwise("as_declared")
    )
    return declared_df.join(actual_df, ["table_name", "column_name"], "full").select(
        *schema, "data_type", finding.alias("finding"), "num_rows", "missing_count"
    )
