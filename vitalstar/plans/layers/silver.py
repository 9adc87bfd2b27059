"""Silver layer: cleaned reports that conform to the warehouse's types and constraints.

Values are parsed with the cleaned layer's expressions; this layer only rounds and validates them.
Every raw report is routed to either silver or quarantine. Validation runs before location
normalization, the most expensive cleaning step, so a job only normalizes the locations it reads.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    octet_length,
    struct,
    transform,
    when,
    zip_with,
)

from vitalstar import __version__
from vitalstar.functions.numbers import (
    sum_columns,
    any_of,
    is_whole_number,
    null_to_zero,
    percent,
)
from vitalstar.functions.periods import calendar_parts
from vitalstar.functions.text import build_identifier, place_name
from vitalstar.operators.cleaning import parse_numeric_array, period_in, place_in
from vitalstar.operators.columns import with_columns_no_pushdown
from vitalstar.operators.constraints import any_null, first_violated_rule
from vitalstar.plans.layers.bronze import (
    supplemental_batch_name,
    to_bronze,
    filled_cells,
    filter_new_reports,
)
from vitalstar.plans.layers.cleaned import clean_proportion
from vitalstar.plans.warehouse import MONTH_PARTITION_COLUMNS, Warehouse
from vitalstar.schema import (
    AREA_COLUMNS,
    AGE_BAND_COLUMNS,
    COUNT_COLUMNS,
    FACILITY,
    LOCATION_COLUMNS,
    PROCESSING_SCHEMA,
    PROPORTIONS,
    QUARANTINE_SCHEMA,
    RATE_SOURCES,
    RAW_COMMUNE,
    RAW_LOCATION_COLUMNS,
    SILVER_SCHEMA,
    SILVER_REPORT_SCHEMA,
    SOURCE_SCHEMA,
)
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.store import SIDE_OUTPUT
from vitalstar.sources.tables import read_reports

# Maximum length in characters of each location column, from country down to facility.
MAX_LOCATION_LENGTHS = [100, 100, 100, 150, 150, 200]
# Smallest absolute value that overflows each decimal rate type after rounding.
_RATE_LIMITS = {"decimal(5,2)": 999.995, "decimal(10,2)": 99_999_999.995}


def _round_half_up(number: Column) -> Column:
    """Round half away from zero. Whole numbers skip the decimal conversion that rounding needs."""
    return when(is_whole_number(number), number).otherwise(F.round(number))


def _parsed_count(col_name: str) -> Column:
    return expr(f"_counts[{COUNT_COLUMNS.index(col_name)}]")


def _newborn_deaths() -> Column:
    return sum_columns(
        null_to_zero(_parsed_count(age_band)) for age_band in AGE_BAND_COLUMNS
    )


@cache
def _parsed_columns() -> dict[str, Column]:
    """Return intermediate columns that are parsed once for both validation and silver output."""
    exceeds_max_length = zip_with(
        array(*RAW_LOCATION_COLUMNS),
        lit(MAX_LOCATION_LENGTHS),
        lambda location, max_length: length(place_name(location)) > max_length,
    )
    # Normalization yields at most two characters per byte, so short names can skip it here.
    may_be_too_long = (
        greatest(*map(octet_length, RAW_LOCATION_COLUMNS))
        > min(MAX_LOCATION_LENGTHS) // 2
    )
    return {
        "_period": period_in("periode"),
        "_counts": transform(parse_numeric_array(COUNT_COLUMNS), _round_half_up),
        "_too_long": may_be_too_long & array_contains(exceeds_max_length, True),
    }


@cache
def _rejection_reason() -> Column:
    overflow_conditions = [
        greatest(array_max("_counts"), _newborn_deaths()) >= 2**31,
        least(array_min("_counts"), _newborn_deaths()) < -(2**31),
        *(
            F.abs(clean_proportion(source_col)) >= _RATE_LIMITS[SILVER_SCHEMA[rate_col]]
            for rate_col, source_col in RATE_SOURCES.items()
        ),
    ]
    return first_violated_rule(
        {
            "missing_place": any_null(RAW_LOCATION_COLUMNS),
            "bad_period": isnull("_period"),
            "too_long": col("_too_long"),
            "overflow": any_of(overflow_conditions),
            "negative_total": (_parsed_count("deces_maternels_total") < 0)
            | (_newborn_deaths() < 0),
        }
    )


@cache
def _silver_measures() -> dict[str, Column]:
    num_parsed = sum_columns(
        _parsed_count(col_name).isNotNull().cast("int") for col_name in COUNT_COLUMNS
    )
    measures = {
        **calendar_parts("periode_date"),
        **{
            col_name: null_to_zero(_parsed_count(col_name))
            for col_name in COUNT_COLUMNS
        },
        "total_deces_neonatals": _newborn_deaths(),
        **{
            rate_col: clean_proportion(source_col)
            for rate_col, source_col in RATE_SOURCES.items()
        },
        "completude_donnees": percent(filled_cells(), lit(len(SOURCE_SCHEMA))),
        "taux_remplissage": percent(num_parsed, lit(len(COUNT_COLUMNS))),
    }
    return {
        name: measure.try_cast(SILVER_SCHEMA[name])
        for name, measure in measures.items()
    }


def screened(raw_df: DataFrame) -> DataFrame:
    """Parse and validate raw reports, adding a rejection ``reason`` that is null for valid rows."""
    validation_cols = {"reason": _rejection_reason(), "periode_date": col("_period")}
    return with_columns_no_pushdown(
        raw_df.withColumns(_parsed_columns()), validation_cols
    )


def to_staged_silver(raw_df: DataFrame) -> DataFrame:
    """Transform like :func:`to_silver`, without normalizing the areas above facility level.

    Jobs that keep one row per facility can then call :func:`with_standard_areas` on just those.
    """
    return with_silver_measures(screened(raw_df).filter("reason IS NULL")).drop(
        "reason"
    )


def with_silver_measures(validated_df: DataFrame) -> DataFrame:
    """Add silver measures from the already parsed columns and normalize the facility name."""
    return (
        validated_df.withColumns({**_silver_measures(), FACILITY: place_in(FACILITY)})
        .drop("periode", *PROPORTIONS, *_parsed_columns())
        .withColumnRenamed(RAW_COMMUNE, "commune")
    )


def get_location_columns(reports_df: DataFrame) -> list[str]:
    """Return the location columns of staged or final silver rows. Staged rows lack ``geo_id``."""
    return [
        name for name in reports_df.columns if name in (*LOCATION_COLUMNS, "geo_id")
    ]


def with_standard_areas(reports_df: DataFrame) -> DataFrame:
    """Normalize the area names of staged rows and add ``geo_id``. No-op for final silver rows."""
    if "geo_id" in reports_df.columns:
        return reports_df
    normalized_df = reports_df.withColumns(
        {area: place_in(area) for area in AREA_COLUMNS}
    )
    return normalized_df.withColumn("geo_id", build_identifier(*LOCATION_COLUMNS))


def to_silver(raw_df: DataFrame) -> DataFrame:
    """Transform valid raw reports into silver rows, preserving lineage columns.

    Rows are cleaned, with counts rounded to integers and rates to two decimals. Because cleaning
    masks missing values, each row also records the percentage of source fields that were populated
    and of count fields that were numeric.
    """
    return with_standard_areas(to_staged_silver(raw_df))


def to_quarantine(raw_df: DataFrame) -> DataFrame:
    """Return the raw reports that fail validation, unchanged, with their rejection ``reason``."""
    return (
        screened(raw_df).filter("reason IS NOT NULL").select(*raw_df.columns, "reason")
    )


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports in ``data_dir`` and transform them into silver rows."""
    return to_silver(read_reports(spark, data_dir))


def read_staged_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports in ``data_dir`` and transform them into staged silver rows."""
    return to_staged_silver(read_reports(spark, data_dir))


def store_silver(
    warehouse: Warehouse, bronze_df: DataFrame, run: Run, batch_name: str | None = None
) -> dict[str, int]:
    """Split a bronze batch into silver and quarantine, returning accepted and rejected row counts.

    The batch is read and validated in a single pass. It is written only once, under ``batch_name``
    if given and otherwise under the run's batch ID.
    """
    quarantine_record = when(isnotnull("reason"), struct(*QUARANTINE_SCHEMA))
    audit_cols = {
        "processed_timestamp": run.timestamp,
        "processing_version": lit(__version__),
    }
    validated_df = screened(bronze_df).withColumns(
        {SIDE_OUTPUT: quarantine_record, **audit_cols}
    )
    output_df = with_standard_areas(with_silver_measures(validated_df))
    # Null the partition columns of rejected rows to avoid spreading them over many small files.
    output_df = output_df.withColumns(
        {name: when(isnull("reason"), col(name)) for name in MONTH_PARTITION_COLUMNS}
    )
    row_counts = warehouse.silver.append_divided(
        output_df, batch_name or run.batch_id, warehouse.quarantine
    )
    return dict(zip(("rows_accepted", "rows_rejected"), row_counts))


def add_to_silver(warehouse: Warehouse, raw_df: DataFrame, run: Run) -> None:
    """Load the raw reports that are not already in silver or quarantine."""
    new_df = filter_new_reports(raw_df, warehouse.silver, warehouse.quarantine)
    store_silver(
        warehouse,
        to_bronze(new_df, run.batch_id),
        run,
        supplemental_batch_name(run.batch_id),
    )


def silver_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load valid reports into the month-partitioned silver table and quarantine the rest.

    The load is idempotent: each report is written only once across all runs.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    add_to_silver(warehouse, read_reports(spark, data_dir), run)
    return warehouse.silver.read().select(
        "report_id", *SILVER_REPORT_SCHEMA, *PROCESSING_SCHEMA
    )


def quarantine_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Quarantine reports that fail validation, storing the full record and rejection reason."""
    raw_df = read_reports(spark, data_dir)
    quarantine = Warehouse(spark, warehouse_dir).quarantine
    new_df = filter_new_reports(
        to_quarantine(to_bronze(raw_df, run.batch_id)), quarantine
    )
    quarantine.append(new_df, supplemental_batch_name(run.batch_id))
    return quarantine.read().select(
        "report_id", "reason", FACILITY, "periode", "source_file"
    )
