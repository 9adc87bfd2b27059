"""Synthetic report generation at any scale, for cluster load testing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    pmod,
    xxhash64,
)

from vitalstar.functions.numbers import sum_columns
from vitalstar.functions.periods import period_label
from vitalstar.schema import (
    CAUSE_COLUMNS,
    COUNT_COLUMNS,
    FACILITY,
    PROPORTIONS,
    RAW_COMMUNE,
    TABLE_SCHEMAS,
)

# Cardinality of each geographic level. Each count divides the next, so the areas form a hierarchy.
_AREA_COUNTS = {
    "pays": 1,
    "region": 5,
    "province": 10,
    "district_sanitaire": 50,
    RAW_COMMUNE: 100,
}


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(num_buckets))


def generate_synthetic_reports(
    spark: SparkSession, num_rows: int, year: int = 2025
) -> DataFrame:
    """Deterministically generate ``num_rows`` valid raw reports, twelve per facility."""
    facility_id = floor(col("id") / 12)
    month = make_date(lit(year), (col("id") % 12 + 1).cast("int"), lit(1))
    count_exprs = {
        name: (_hash_bucket(name, 20) == 0).cast("int") for name in COUNT_COLUMNS
    }
    columns = {
        "report_id": col("id") + 1,
        **{
            area: format_string("Zone %d", facility_id % n)
            for area, n in _AREA_COUNTS.items()
        },
        FACILITY: format_string("Centre %d", facility_id),
        "periode": period_label(month),
        **count_exprs,
        "deces_maternels_total": sum_columns(
            count_exprs[cause] for cause in CAUSE_COLUMNS
        ),
        **{name: _hash_bucket(name, 1001) / 10 for name in PROPORTIONS},
        "source_file": lit("synthetic"),
        "ingestion_timestamp": date_add(last_day(month), 5),
    }
    typed_columns = [
        columns[name].cast(dtype).alias(name)
        for name, dtype in TABLE_SCHEMAS["raw_reports"].items()
    ]
    return spark.range(num_rows).select(*typed_columns)
