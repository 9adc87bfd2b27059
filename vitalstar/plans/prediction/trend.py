"""Linear trend forecasts of monthly deaths by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, lit, regr_slope, sequence

from vitalstar.functions.periods import month_index
from vitalstar.plans.dashboards.executive import deaths_by_region_month
from vitalstar.plans.star.joins import StarSchema


def regional_trend_forecast(
    spark: SparkSession, data_dir: str, months_ahead: int = 3
) -> DataFrame:
    """Fit a least-squares trend to each region's deaths and extrapolate past its last month."""
    monthly_df = deaths_by_region_month(StarSchema(spark, data_dir)).withColumn(
        "x", month_index()
    )
    trends_df = monthly_df.groupBy("region").agg(
        count("*").cast("int").alias("points"),
        regr_slope("deces", "x").alias("slope"),
        avg("x").alias("mean_x"),
        avg("deces").alias("mean_deaths"),
        sequence(F.max("x") + 1, F.max("x") + months_ahead, lit(1)).alias("ahead"),
    )
    return (
        trends_df.filter("points >= 2")
        .withColumn("x", explode("ahead"))
        .selectExpr(
            "region",
            "int(x DIV 12) AS annee",
            "int(pmod(x, 12)) + 1 AS mois",
            "points",
            "slope",
            "mean_deaths + slope * (x - mean_x) AS forecast",
        )
    )
