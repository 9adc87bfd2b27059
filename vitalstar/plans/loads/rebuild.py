"""Full rebuild of the star schema from bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import countDistinct

from vitalstar.functions.numbers import mean, total
from vitalstar.plans.loads.audit import audited
from vitalstar.plans.loads.daily import batch_of_reports
from vitalstar.plans.loads.steps import Figures
from vitalstar.plans.quality.integrity import require_fact_integrity
from vitalstar.plans.star.dimensions import insert_new_causes
from vitalstar.plans.star.facts import ALL_KINDS
from vitalstar.plans.star.joins import StarSchema, newborn_deaths
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import FACILITY, FACT_GRAINS
from vitalstar.session import run_concurrently
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.tables import read_reports

REBUILD_JOB_NAME = "star_schema_rebuild"


def build_star(warehouse: Warehouse, raw_df: DataFrame, run: Run) -> Figures:
    """Populate an empty warehouse from raw reports: silver, all dimensions and facts, and the mart.

    Also writes the latest-report table, so daily and incremental loads can resume from this state.
    """
    load = batch_of_reports(warehouse, raw_df, run, ALL_KINDS)
    warehouse.create_tables()
    silver_metrics, _ = run_concurrently(
        warehouse.spark, lambda: load.silver({}), lambda: insert_new_causes(warehouse)
    )
    fact_metrics = load.facts(silver_metrics | load.matching(silver_metrics))
    require_fact_integrity(StarSchema(warehouse.spark, warehouse.folder))
    load.mart(fact_metrics)
    return fact_metrics


def star_schema_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Rebuild the star schema from raw reports only and return aggregates by region and month."""
    raw_df = read_reports(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    audited(
        warehouse, REBUILD_JOB_NAME, run, lambda: build_star(warehouse, raw_df, run)
    )
    return (
        StarSchema(spark, warehouse.folder)
        .facts(*FACT_GRAINS)
        .groupBy("region", "annee", "mois")
        .agg(
            countDistinct(FACILITY).alias("nombre_formations"),
            total("nombre_deces").alias("deces_maternels"),
            total("deces_audites").alias("deces_audites"),
            total(newborn_deaths()).alias("deces_neonatals"),
            mean("couverture_cpn1_trimestre1").alias("couverture_cpn1_moyenne"),
        )
    )
