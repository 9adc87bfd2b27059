"""Consistency checks across reports, and between reports and existing warehouse data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
)

from vitalstar.functions.periods import date_key
from vitalstar.functions.text import slugify
from vitalstar.operators.groups import most_frequent, with_group_totals
from vitalstar.plans.layers.cleaned import count_location_spellings
from vitalstar.plans.layers.latest import latest
from vitalstar.plans.layers.silver import read_silver
from vitalstar.plans.star.dimensions import filter_current_versions
from vitalstar.plans.star.joins import newborn_deaths
from vitalstar.schema import FACILITY, NEONATAL_SOURCES, LOCATION_COLUMNS
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import read_table


def geo_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reported location's children and check that it has exactly one parent."""
    edges = [
        struct(
            lit(level).alias("level_name"),
            col(level).alias("place"),
            lit(neighbour == parent).alias("is_parent"),
            col(neighbour).alias("neighbour"),
        )
        for parent, level, child in zip(
            LOCATION_COLUMNS, LOCATION_COLUMNS[1:], LOCATION_COLUMNS[2:]
        )
        for neighbour in (parent, child)
    ]
    neighbours_df = (
        count_location_spellings(read_table(spark, data_dir, "raw_reports"))
        .select("reports", inline(array(*edges)))
        .groupBy("level_name", "place", "is_parent", "neighbour")
        .agg(F.sum("reports").alias("reports"))
    )
    is_parent = col("is_parent")
    return neighbours_df.groupBy("level_name", "place").agg(
        F.sum(when(is_parent, col("reports"))).alias("reports"),
        count_if(~is_parent).alias("children"),
        count_if(is_parent).alias("parents"),
        most_frequent("neighbour", "reports", among=is_parent).alias("main_parent"),
        (count_if(is_parent) == 1).alias("is_consistent"),
    )


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location names that differ from a more common spelling only in accents or punctuation.

    Cleaning does not merge these variants, so each splits a region's totals or duplicates a
    facility until it is corrected at the source.
    """
    unaccented_name = regexp_replace("place", r"\p{M}", "")
    names_df = (
        count_location_spellings(read_table(spark, data_dir, "raw_reports"))
        .unpivot("reports", list(LOCATION_COLUMNS), "level_name", "place")
        .groupBy("level_name", "place")
        .agg(F.sum("reports").alias("reports"))
        .withColumn("slug", nullif(slugify(unaccented_name), lit("")))
    )
    sort_key = struct((-col("reports")).alias("fewer"), "place")
    ranked_df = with_group_totals(
        materialize(names_df, "place-names"),
        ["level_name", "slug"],
        "place",
        usual=(F.min, sort_key),
    )
    return ranked_df.filter("place != usual.place").selectExpr(
        "level_name",
        "place",
        "reports",
        "usual.place AS usual_spelling",
        "-usual.fewer AS usual_reports",
    )


def _select_measures(facts_df: DataFrame, alias: str) -> DataFrame:
    measures = struct(*NEONATAL_SOURCES, newborn_deaths().alias("deaths"))
    return facts_df.select(FACILITY, "date_key", measures.alias(alias))


def _distinct_months(facts_df: DataFrame) -> DataFrame:
    """Materialize the distinct months so Spark knows they are small enough for a broadcast join."""
    return materialize(facts_df.select("date_key").distinct(), "months")


def fact_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored neonatal facts against new reports for the months present in both."""
    facilities_df = filter_current_versions(
        read_table(spark, data_dir, "geo_dimension")
    ).select("geo_key", FACILITY)
    facts_df = read_table(spark, data_dir, "neonatal_facts").join(
        facilities_df, "geo_key"
    )
    stored_df = _select_measures(facts_df, "stored")

    # Filter to the stored months before deduplicating, so fewer reports are shuffled.
    silver_df = read_silver(spark, data_dir).withColumn(
        "date_key", date_key("periode_date")
    )
    silver_df = silver_df.join(_distinct_months(stored_df), "date_key", "left_semi")
    latest_df = latest(silver_df, ["date_key", *NEONATAL_SOURCES.values()])
    renamed_df = latest_df.withColumnsRenamed(
        {source: target for target, source in NEONATAL_SOURCES.items()}
    )
    new_df = materialize(_select_measures(renamed_df, "new"), "new-facts")
    stored_df = stored_df.join(_distinct_months(new_df), "date_key", "left_semi")

    diff_type = when(isnull("new"), "only_stored").when(isnull("stored"), "only_new")
    return (
        stored_df.join(new_df, [FACILITY, "date_key"], "full")
        .filter("stored IS DISTINCT FROM new")
        .withColumn("difference", diff_type.otherwise("changed"))
        .selectExpr(
            FACILITY,
            "date_key",
            "difference",
            "stored.deaths AS stored_deces",
            "new.deaths AS new_deces",
            "stored.taux_mortalite_neonatale AS stored_rate",
            "new.taux_mortalite_neonatale AS new_rate",
        )
    )
