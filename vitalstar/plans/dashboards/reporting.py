"""Reporting dashboard: coverage, completeness, gaps and timeliness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    lit,
    median,
    months_between,
    sequence,
    struct,
    when,
    year,
)

from vitalstar.functions.numbers import mean, percent, total
from vitalstar.plans.layers.latest import FACILITY_MONTH, arrival_order_columns
from vitalstar.plans.layers.silver import read_silver
from vitalstar.plans.star.joins import StarSchema
from vitalstar.schema import FACILITY
from vitalstar.settings import DEFAULT_WINDOW, ReportingWindow

_DISTRICT_KEYS = ["region", "district_sanitaire"]
_DISTRICT_MONTH_KEYS = [*_DISTRICT_KEYS, "annee", "mois"]
_IS_EFFECTIVE = "effective_date <= date_jour AND date_jour < expiration_date"


def coverage_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, audit coverage and antenatal coverage by region and month."""
    return (
        StarSchema(spark, data_dir)
        .facts("indicator_facts", "maternal_facts")
        .groupBy("region", "annee", "mois")
        .agg(
            count_if(isnull("cause_key")).alias("reports"),
            total("nombre_deces").alias("deces_maternels"),
            total("deces_audites").alias("deces_audites"),
            mean("completude_donnees").alias("completude_moyenne"),
            mean("taux_remplissage").alias("remplissage_moyen"),
            mean("couverture_cpn1_trimestre1").alias("couverture_cpn1_moyenne"),
        )
        .withColumn("couverture_audit", percent("deces_audites", "deces_maternels"))
    )


def audit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unaudited maternal deaths per district and find the oldest month with a backlog.

    The backlog is computed per facility-month, so surplus audits in one cannot offset a backlog
    in another, as they would in an aggregate coverage rate.
    """
    facility_months_df = (
        StarSchema(spark, data_dir)
        .facts("maternal_facts")
        .groupBy(*_DISTRICT_KEYS, FACILITY, "date_jour")
        .agg(
            F.sum("nombre_deces").alias("deaths"),
            F.sum("deces_audites").alias("audits"),
        )
    )
    unaudited = greatest(col("deaths") - greatest("audits", lit(0)), lit(0))
    return facility_months_df.groupBy(*_DISTRICT_KEYS).agg(
        F.sum("deaths").alias("deces_maternels"),
        F.sum(unaudited).alias("deces_unaudited"),
        countDistinct(when(unaudited > 0, col(FACILITY))).alias("facilities_behind"),
        F.min(when(unaudited > 0, col("date_jour"))).alias("oldest_month"),
    )


def _expected_reports(star: StarSchema) -> DataFrame:
    """Count the geography rows in effect per district for each month of the time dimension.

    Rows with the same validity period are pre-aggregated and exploded to one row per year they
    span, which turns the range join into an equi-join.
    """
    calendar_df = star.table("time_dimension").withColumn("year", year("date_jour"))
    first_year, last_year = map(
        lit, calendar_df.agg(F.min("year"), F.max("year")).first()
    )
    years = sequence(
        least(greatest(year("effective_date"), first_year), last_year),
        greatest(least(year("expiration_date"), last_year), first_year),
    )
    return (
        star.table("geo_dimension")
        .groupBy(*_DISTRICT_KEYS, "effective_date", "expiration_date")
        .count()
        .withColumn("year", explode(years))
        .join(calendar_df, "year")
        .filter(_IS_EFFECTIVE)
        .groupBy(*_DISTRICT_MONTH_KEYS)
        .agg(F.sum("count").alias("expected"))
    )


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of active facilities that reported, by district and month."""
    star = StarSchema(spark, data_dir)
    reported_df = (
        star.facts("neonatal_facts")
        .filter(_IS_EFFECTIVE)
        .groupBy(*_DISTRICT_MONTH_KEYS)
        .agg(countDistinct("geo_key").alias("reported"))
    )
    monthly_df = (
        _expected_reports(star)
        .join(reported_df, _DISTRICT_MONTH_KEYS, "left")
        .fillna(0, ["reported"])
    )
    return monthly_df.withColumn("completeness_pct", percent("reported", "expected"))


def reporting_gaps(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find runs of consecutive missing months after each facility's first report in ``window``."""
    silver_df = read_silver(spark, data_dir).filter(window.contains("periode_date"))
    next_period = lead("periode_date").over(
        Window.partitionBy(FACILITY).orderBy("periode_date")
    )
    last_month = lit(window.end.replace(day=1))
    gap_start = col("gap_start")
    gap_end = col("gap_end")
    return (
        silver_df.select(*FACILITY_MONTH)
        .distinct()
        .select(
            FACILITY,
            add_months("periode_date", 1).alias("gap_start"),
            coalesce(add_months(next_period, -1), last_month).alias("gap_end"),
        )
        .filter(gap_start <= gap_end)
        .withColumn(
            "months_missing", months_between(gap_end, gap_start).cast("int") + 1
        )
        .withColumn("is_open", gap_end == last_month)
    )


def reporting_timeliness(
    spark: SparkSession, data_dir: str, window: ReportingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute days from month end to first report, and revision counts, by district and year."""
    silver_df = read_silver(spark, data_dir).filter(window.contains("periode_date"))
    order_cols = arrival_order_columns(silver_df)
    totals = struct("deces_maternels_total", "total_deces_neonatals").alias("totals")
    facility_months_df = silver_df.groupBy(*FACILITY_MONTH).agg(
        F.min(struct(*order_cols, totals, *_DISTRICT_KEYS)).alias("first"),
        F.max(struct(*order_cols, totals)).alias("last"),
    )
    delay = datediff(
        col("first.ingestion_timestamp").cast("date"), last_day("periode_date")
    )
    district_cols = [col(f"first.{key}").alias(key) for key in _DISTRICT_KEYS]
    return facility_months_df.groupBy(
        *district_cols, year("periode_date").alias("annee")
    ).agg(
        count("*").alias("facility_months"),
        # An exact median is cheap: it keeps one counter per distinct value; delays are whole days.
        median(delay).alias("median_delay"),
        F.max(delay).alias("max_delay"),
        count_if(col("first.totals") != col("last.totals")).alias("revised"),
    )
