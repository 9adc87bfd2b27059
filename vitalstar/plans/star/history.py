"""Facility history: location changes, name changes and their effect on reported totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    countDistinct,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
)

from vitalstar.functions.text import slugify
from vitalstar.operators.components import connected_components
from vitalstar.operators.groups import with_group_totals
from vitalstar.operators.merge import OPEN_END_DATE, union_all
from vitalstar.plans.layers.latest import latest
from vitalstar.plans.layers.silver import read_silver
from vitalstar.plans.star.dimensions import filter_current_versions
from vitalstar.plans.star.joins import StarSchema, deaths_by_type, newborn_deaths
from vitalstar.schema import AREA_COLUMNS, FACILITY, LOCATION_COLUMNS
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import read_table


def geo_history_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each facility's location history from its monthly reports as SCD Type 2 versions.

    Reports are deduplicated to the latest per facility and month before the window functions
    run, so resubmissions do not add rows.
    """
    facility_window = Window.partitionBy(FACILITY).orderBy("periode_date")
    area = struct(*AREA_COLUMNS)
    monthly_reports = latest(read_silver(spark, data_dir), AREA_COLUMNS).withColumns(
        {
            "moved": ~area.eqNullSafe(lag(area).over(facility_window)),
            "position": row_number().over(facility_window),
            "past_the_end": count("*").over(Window.partitionBy(FACILITY)) + 1,
        }
    )
    next_start = lead("periode_date").over(facility_window)
    next_position = coalesce(lead("position").over(facility_window), "past_the_end")
    return monthly_reports.filter("moved").select(
        *LOCATION_COLUMNS,
        row_number().over(facility_window).alias("version_no"),
        col("periode_date").alias("effective_date"),
        coalesce(next_start, lit(OPEN_END_DATE)).alias("expiration_date"),
        next_start.isNull().alias("is_current"),
        (next_position - col("position")).alias("reports"),
    )


def restate_to_current_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate neonatal deaths by year and by each facility's historical and current region."""
    star = StarSchema(spark, data_dir)
    current_regions = filter_current_versions(star.table("geo_dimension")).select(
        FACILITY, col("region").alias("today")
    )
    facility_years = (
        star.facts("neonatal_facts")
        .groupBy(FACILITY, "annee", col("region").alias("region_then"))
        .agg(count("*").alias("facts"), F.sum(newborn_deaths()).alias("deaths"))
    )
    return (
        facility_years.join(current_regions, FACILITY, "left")
        .groupBy(
            "annee", "region_then", coalesce("today", "region_then").alias("region_now")
        )
        .agg(
            F.sum("facts").alias("facts"),
            count("*").alias("facilities"),
            F.sum("deaths").alias("deces_neonatals"),
        )
    )


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group geography rows that refer to the same facility across spellings, names and versions.

    Rows are linked transitively by a matching name slug or registry code. To avoid generating
    pairs, rows that share a slug collapse into one node, and each of its codes adds an edge to
    the smallest node with that code.
    """
    geo_df = read_table(spark, data_dir, "geo_dimension").select(
        "geo_key",
        "is_current",
        slugify(col(FACILITY)).alias("name_slug"),
        nullif("code_formation", lit("")).alias("code"),
    )
    geo_df = geo_df.withColumn("slug", nullif("name_slug", lit("")))
    geo_df = with_group_totals(
        geo_df, ["slug"], "geo_key", first_of_slug=(F.min, "geo_key")
    )
    geo_df = materialize(
        geo_df.withColumn("node", coalesce("first_of_slug", "geo_key")), "slugs"
    )
    edges = with_group_totals(
        geo_df, ["code"], "geo_key", first_of_code=(F.min, "node")
    )
    components = connected_components(edges, "node", "first_of_code")
    grouped_df = geo_df.join(components, "node", "left").withColumn(
        "group_key", coalesce("root", "node")
    )
    group_stats_df = with_group_totals(
        grouped_df,
        ["group_key"],
        "geo_key",
        group_size=(F.sum, lit(1)),
        current_rows=(F.sum, col("is_current").cast("int")),
    )
    return group_stats_df.select(
        "geo_key", "name_slug", "group_key", "group_size", "current_rows"
    )


def facts_by_facility_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deaths per facility across its names, spellings and locations.

    Each group from :func:`facility_identity_groups` takes its name and region from its current
    row, falling back to the row with the latest effective date.
    """
    star = StarSchema(spark, data_dir)
    groups = facility_identity_groups(spark, data_dir).select("geo_key", "group_key")
    members = materialize(
        star.table("geo_dimension").join(groups, "geo_key"), "identities"
    )
    row_priority = struct("is_current", "effective_date", bitwise_not("geo_key"))
    group_attributes = members.groupBy("group_key").agg(
        max_by(struct(FACILITY, "region"), row_priority).alias("leading"),
        countDistinct(FACILITY).alias("names"),
    )
    facts = union_all([star.table("maternal_facts"), star.table("neonatal_facts")])
    joined_facts = facts.join(star.table("time_dimension"), "date_key").join(
        members, "geo_key"
    )
    totals = joined_facts.groupBy("group_key").agg(
        *deaths_by_type(),
        countDistinct("date_key").alias("months_reported"),
        F.min("date_jour").alias("first_month"),
        F.max("date_jour").alias("last_month"),
    )
    return group_attributes.select("group_key", "leading.*", "names").join(
        totals, "group_key"
    )
