"""Geography dashboard: province map, heatmap, comparisons and drill-down."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    grouping_id,
    isnotnull,
    rank,
    try_divide,
    when,
)

from vitalstar.functions.numbers import percent
from vitalstar.functions.periods import season
from vitalstar.plans.star.joins import (
    StarSchema,
    combined_deaths,
    deaths_by_type,
    newborn_deaths,
)
from vitalstar.schema import FACILITY, LOCATION_COLUMNS

_PROVINCE_KEYS = ["region", "province"]
_DEATH_COLUMNS = ["deces_maternels", "deces_neonatals"]


def province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's centroid, current facility count and deaths, even without facts."""
    star = StarSchema(spark, data_dir)
    is_current_geocoded = (
        col("is_current") & isnotnull("latitude") & isnotnull("longitude")
    )
    centroid = [
        avg(when(is_current_geocoded, col(axis).cast("double"))).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    facility_count = count_if("is_current").alias("facilities")
    provinces_df = (
        star.table("geo_dimension")
        .groupBy(*_PROVINCE_KEYS)
        .agg(facility_count, *centroid)
    )
    deaths_df = star.deaths().groupBy(*_PROVINCE_KEYS).agg(*deaths_by_type())
    joined_df = provinces_df.join(deaths_df, _PROVINCE_KEYS, "left").fillna(
        0, _DEATH_COLUMNS
    )
    return joined_df.withColumn(
        "deces_per_facility", try_divide(combined_deaths(), "facilities")
    )


def province_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot deaths per province and year into month columns, leaving unreported months null."""
    deaths = coalesce("nombre_deces", newborn_deaths())
    month_cols = [
        F.sum(when(col("mois") == month, deaths)).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    by_province_year = (
        StarSchema(spark, data_dir).deaths().groupBy(*_PROVINCE_KEYS, "annee")
    )
    return by_province_year.agg(*month_cols, F.sum(deaths).alias("year_total"))


def region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's yearly share of national deaths, rank and prior-year rank."""
    regions_df = (
        StarSchema(spark, data_dir)
        .deaths()
        .groupBy("annee", "region")
        .agg(*deaths_by_type())
    )
    year_window = Window.partitionBy("annee")
    ranked_df = regions_df.withColumns(
        {
            "share_pct": percent(
                combined_deaths(), F.sum(combined_deaths()).over(year_window)
            ),
            "region_rank": rank().over(year_window.orderBy(combined_deaths().desc())),
        }
    )
    prior_year_window = (
        Window.partitionBy("region").orderBy("annee").rangeBetween(-1, -1)
    )
    return ranked_df.withColumn(
        "previous_rank", F.max("region_rank").over(prior_year_window)
    )


def facility_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deaths at every location level, from the grand total (0) to the facility (6)."""
    # Pre-aggregate to one row per facility so the rollup expands those rows, not every fact.
    facilities_df = (
        StarSchema(spark, data_dir)
        .deaths()
        .groupBy(*LOCATION_COLUMNS)
        .agg(*deaths_by_type())
    )
    location_rollup = facilities_df.withColumn("name", col(FACILITY)).rollup(
        *LOCATION_COLUMNS
    )
    return location_rollup.agg(
        (len(LOCATION_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        *[F.sum(name).alias(name) for name in _DEATH_COLUMNS],
        countDistinct("name").alias("facilities"),
    ).select("depth", *LOCATION_COLUMNS, *_DEATH_COLUMNS, "facilities")


def seasonal_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's neonatal deaths per report between the rainy and dry seasons."""
    seasons_df = (
        StarSchema(spark, data_dir)
        .facts("neonatal_facts")
        .groupBy(*_PROVINCE_KEYS, season(col("mois")).alias("saison"))
        .agg(
            count("*").alias("facts"), F.sum(newborn_deaths()).alias("deces_neonatals")
        )
        .withColumn("deces_per_fact", col("deces_neonatals") / col("facts"))
    )
    province_window = Window.partitionBy(*_PROVINCE_KEYS)
    province_mean = F.sum("deces_neonatals").over(province_window) / F.sum(
        "facts"
    ).over(province_window)
    return seasons_df.withColumn(
        "seasonal_index", try_divide("deces_per_fact", province_mean)
    )
