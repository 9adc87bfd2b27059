"""Gold tables built directly from the bronze and silver layers, bypassing the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct

from vitalstar.operators.columns import compare_schema
from vitalstar.operators.constraints import ConstraintViolation
from vitalstar.plans.layers.cleaned import clean
from vitalstar.plans.layers.latest import latest
from vitalstar.plans.layers.silver import to_silver
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import FACILITY, SILVER_REPORT_SCHEMA
from vitalstar.settings import DEFAULT_WINDOW, ReportingWindow
from vitalstar.sources.catalog import save_external_table
from vitalstar.sources.tables import read_reports

_GOLD_REQUIRED_COLUMNS = ("pays", "region", "periode_date", "geo_id")


def region_year_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate deaths by region and year, writing the bronze, silver and gold layers in turn.

    All reports with a valid period are counted, including resubmitted and corrected ones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bronze_df = warehouse.store("bronze", read_reports(spark, data_dir))

    def validate_silver(df: DataFrame) -> None:
        if missing_cols := compare_schema(df, _GOLD_REQUIRED_COLUMNS).missing:
            raise ConstraintViolation(
                f"The cleaned layer lacks the columns {missing_cols}"
            )
        if df.count() > bronze_df.count():
            raise ConstraintViolation("Cleaning gave more rows than it was given")

    silver_df = warehouse.store("silver", clean(bronze_df), validate_silver)
    totals_df = (
        silver_df.filter("annee IS NOT NULL")
        .groupBy("region", "annee")
        .agg(
            count("*").alias("reports"),
            F.sum("deces_maternels_total").alias("deces_maternels"),
            F.sum("total_deces_neonatals").alias("deces_neonatals"),
        )
    )
    return warehouse.store("gold", totals_df)


def aggregate_by_district_quarter(latest_df: DataFrame) -> DataFrame:
    """Aggregate report, facility and death counts by district and quarter."""
    return latest_df.groupBy(
        "region", "province", "district_sanitaire", "annee", "trimestre"
    ).agg(
        count("*").alias("reports"),
        countDistinct(FACILITY).alias("facilities"),
        F.sum("deces_maternels_total").alias("deces_maternels"),
        F.sum("deces_maternels_audites").alias("deces_audites"),
        F.sum("total_deces_neonatals").alias("deces_neonatals"),
    )


def windowed_layer_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    window: ReportingWindow = DEFAULT_WINDOW,
    database: str = "vitalstar",
) -> DataFrame:
    """Register a reporting window's layers in the catalog and return the district-quarter model.

    Bronze is exposed as the temp view ``bronze_reports`` without copying data.
    ``<database>.silver_reports`` and ``<database>.gold_district_quarters`` are external tables.
    """
    models_dir = Warehouse(spark, warehouse_dir).path("models")
    read_reports(spark, data_dir).createOrReplaceTempView("bronze_reports")
    in_window_df = to_silver(spark.table("bronze_reports")).filter(
        window.contains("periode_date")
    )
    latest_df = latest(in_window_df, list(SILVER_REPORT_SCHEMA))
    silver_df = save_external_table(latest_df, database, "silver_reports", models_dir)
    return save_external_table(
        aggregate_by_district_quarter(silver_df),
        database,
        "gold_district_quarters",
        models_dir,
    )
