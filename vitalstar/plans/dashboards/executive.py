"""Executive dashboard: KPIs, trends, highest-risk regions and anomaly alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    countDistinct,
    desc,
    isnotnull,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from vitalstar.functions.numbers import mean, percent, total
from vitalstar.functions.periods import month_index
from vitalstar.operators.cleaning import place_in
from vitalstar.operators.columns import named
from vitalstar.operators.outliers import EXTREME_DEVIATIONS
from vitalstar.plans.layers.latest import latest
from vitalstar.plans.layers.silver import read_staged_silver
from vitalstar.plans.star.joins import (
    StarSchema,
    combined_deaths,
    deaths_by_type,
    age_band_measures,
)
from vitalstar.schema import FACILITY
from vitalstar.sources.tables import read_table

# Length of the trailing baseline window, and the minimum number of its months that must have data.
BASELINE_MONTHS = 12
MIN_BASELINE_MONTHS = 6


def deaths_by_region_month(star: StarSchema) -> DataFrame:
    """Aggregate maternal and neonatal deaths by region and month, with their sum as ``deces``."""
    monthly_df = star.deaths().groupBy("region", "annee", "mois").agg(*deaths_by_type())
    return monthly_df.withColumn("deces", combined_deaths())


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs: deaths, mean rates, audits and reporting facilities."""
    audited_deaths = total("deces_audites")
    return (
        StarSchema(spark, data_dir)
        .deaths()
        .groupBy("annee")
        .agg(
            *deaths_by_type(),
            F.sum("deces_communaute").alias("deces_communaute"),
            audited_deaths.alias("deces_audites"),
            countDistinct(FACILITY).alias("facilities"),
            percent(audited_deaths, total("nombre_deces")).alias("taux_audit"),
            mean("taux_mortalite").alias("taux_maternel_moyen"),
            mean("taux_mortalite_neonatale").alias("taux_neonatal_moyen"),
        )
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly deaths per region, month-over-month change and a three-month moving average.

    The window frames are calendar ranges, so a month without facts is skipped, not treated as zero.
    """
    trend_window = Window.partitionBy("region").orderBy(month_index())
    return deaths_by_region_month(StarSchema(spark, data_dir)).withColumns(
        {
            "month_change": col("deces")
            - F.sum("deces").over(trend_window.rangeBetween(-1, -1)),
            "mean_3_months": avg("deces").over(trend_window.rangeBetween(-2, 0)),
        }
    )


def top_regions_at_risk(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the regions with the most deaths per reported facility-month."""
    facility_months = countDistinct("geo_key", "date_key").alias("facility_months")
    regions_df = (
        StarSchema(spark, data_dir)
        .deaths()
        .groupBy("region")
        .agg(*deaths_by_type(), facility_months)
        .withColumn("risk", combined_deaths() / col("facility_months"))
    )
    risk_order = [desc("risk"), asc("region")]
    rank = row_number().over(Window.orderBy(*risk_order)).alias("risk_rank")
    return (
        regions_df.orderBy(*risk_order)
        .limit(top)
        .select("region", rank, *regions_df.columns[1:])
    )


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a region's death count is an outlier against the previous 12 months."""
    baseline_window = (
        Window.partitionBy("region")
        .orderBy(month_index())
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    month_count = count("deces").over(baseline_window)
    has_baseline = month_count >= MIN_BASELINE_MONTHS
    baseline_df = deaths_by_region_month(StarSchema(spark, data_dir)).select(
        "region",
        "annee",
        "mois",
        "deces",
        month_count.cast("int").alias("baseline_months"),
        when(has_baseline, avg("deces").over(baseline_window)).alias("baseline_mean"),
        when(has_baseline, stddev_samp("deces").over(baseline_window)).alias(
            "baseline_std"
        ),
    )
    stddev = col("baseline_std")
    abs_deviation = F.abs(col("deces") - col("baseline_mean"))
    is_alert = (stddev > 0) & (abs_deviation > stddev * EXTREME_DEVIATIONS)
    return baseline_df.withColumn("is_alert", is_alert.eqNullSafe(True))


def neonatal_early_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each neonatal mortality rate into early and late components by age band."""
    facts_df = read_table(spark, data_dir, "neonatal_facts")
    return facts_df.select(
        "fait_id", "geo_key", "date_key", *named(age_band_measures())
    )


def maternal_mortality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maternal deaths per 100,000 live births by region and year, weighted by births.

    The ratio uses only the latest reports, and only those with their own birth count. The
    unweighted mean of their reported rates, which ignores facility size, is also returned.
    """
    measure_cols = ("deces_maternels_total", "taux_mortalite_maternelle")
    latest_df = latest(
        read_staged_silver(spark, data_dir), ("region", "annee", *measure_cols)
    )
    births_df = read_table(spark, data_dir, "report_births").filter(
        "naissances_vivantes >= 0"
    )
    usable_measures = {
        name: when(isnotnull("naissances_vivantes"), col(name)) for name in measure_cols
    }
    deaths = total("deces_maternels_total")
    live_births = total("naissances_vivantes")
    return (
        latest_df.join(births_df, "report_id", "left")
        .withColumns({**usable_measures, "region": place_in("region")})
        .groupBy("region", "annee")
        .agg(
            count("*").alias("reports"),
            count("naissances_vivantes").alias("usable_reports"),
            deaths.alias("deces_maternels"),
            live_births.alias("naissances_vivantes"),
            try_divide(deaths * 100_000.0, live_births).alias("ratio_pour_100k"),
            mean("taux_mortalite_maternelle").alias("taux_declare_moyen"),
        )
    )
