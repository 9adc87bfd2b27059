"""Extreme outlier detection for the silver measures."""

from pyspark.sql import DataFrame, SparkSession

from vitalstar.operators.outliers import outlier_check, screen_outliers
from vitalstar.plans.layers.latest import latest
from vitalstar.plans.layers.silver import read_silver
from vitalstar.plans.quality.rules import SILVER_MEASURES
from vitalstar.sources.scratch import materialize

SCREENED_MEASURES = (
    "total_deces_neonatals",
    "taux_mortalite_neonatale",
    "taux_audit_deces_maternels",
    "couverture_cpn1_trimestre1",
)


def extreme_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that under 1% of rows lie beyond five standard deviations for each silver measure."""
    # Materialize because the check takes two passes, and rereading is cheaper than cleaning again.
    silver_df = materialize(
        read_silver(spark, data_dir).select(*SILVER_MEASURES), "measures"
    )
    return outlier_check(silver_df, SILVER_MEASURES)


def iterative_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the five-sigma test until no outliers remain, so large errors do not mask others."""
    latest_df = latest(read_silver(spark, data_dir), SCREENED_MEASURES)
    return screen_outliers(latest_df, SCREENED_MEASURES)
