"""Causes dashboard: maternal deaths by cause and correlations between indicators."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    expr,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from vitalstar.functions.numbers import percent
from vitalstar.plans.star.joins import MONTH_KEYS, StarSchema
from vitalstar.schema import ALL_CAUSES
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import literal_rows

CORRELATION_MEASURES = (
    "completude_donnees",
    "couverture_cpn1_trimestre1",
    "proportion_deces_pour_100k",
    "taux_audit_deces_maternels",
    "taux_mortalite_neonatale",
    "taux_remplissage",
)


def _deaths_per_cause(star: StarSchema, *group_cols: str) -> DataFrame:
    facts_df = star.deaths_by_cause().filter(col("code_cause") != ALL_CAUSES)
    return facts_df.groupBy(*group_cols).agg(F.sum("nombre_deces").alias("deces"))


def cause_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cause's share of maternal deaths per region and nationally."""
    group_cols = ("region", "code_cause", "nom_cause", "categorie")
    deaths_df = materialize(
        _deaths_per_cause(StarSchema(spark, data_dir), *group_cols), "deaths-per-cause"
    )
    region_total = F.sum("deces").over(Window.partitionBy("region"))
    cause_total = F.sum("deces").over(Window.partitionBy("code_cause"))
    national_total = deaths_df.select(F.sum("deces")).scalar()
    return deaths_df.withColumns(
        {
            "share_pct": percent("deces", region_total),
            "national_share_pct": percent(cause_total, national_total),
        }
    )


def leading_causes_by_quarter(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Rank the top causes of maternal death per region and quarter, with prior-quarter counts."""
    quarter_keys = ("region", "annee", "trimestre")
    deaths_df = _deaths_per_cause(
        StarSchema(spark, data_dir), *quarter_keys, "code_cause"
    )
    trend_window = Window.partitionBy("region", "code_cause").orderBy(
        expr("annee * 4 + trimestre")
    )
    rank_window = Window.partitionBy(*quarter_keys).orderBy(desc("deces"), "code_cause")
    ranked_df = deaths_df.select(
        *quarter_keys,
        row_number().over(rank_window).alias("cause_rank"),
        "code_cause",
        "deces",
        F.sum("deces").over(trend_window.rangeBetween(-1, -1)).alias("previous_deces"),
    )
    return ranked_df.filter((col("cause_rank") <= top) & (col("deces") > 0))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate mortality, audits, antenatal coverage and completeness across facility-months.

    Each Pearson coefficient uses only the months in which both indicators are present, and is
    null if either indicator is constant.
    """
    star = StarSchema(spark, data_dir)
    rate_col = "taux_mortalite_neonatale"
    rates_df = star.by_facility_month("neonatal_facts").agg(
        F.max(rate_col).alias(rate_col)
    )
    observations_df = star.table("indicator_facts").join(rates_df, MONTH_KEYS, "left")
    observations_df = observations_df.selectExpr(
        *[f"double({name}) AS {name}" for name in CORRELATION_MEASURES]
    )
    pairs = list(enumerate(combinations(CORRELATION_MEASURES, 2)))
    stack_args = ", ".join(
        f"{pair_id}, {col_a}, {col_b}" for pair_id, (col_a, col_b) in pairs
    )
    values_df = observations_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    ).dropna()
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlations_df = values_df.groupBy("pair").agg(
        count("*").alias("observations"), when(both_vary, pearson).alias("correlation")
    )
    schema = {"pair": "int", "variable_a": "string", "variable_b": "string"}
    pairs_df = literal_rows(
        spark,
        [dict(zip(schema, (pair_id, *names))) for pair_id, names in pairs],
        schema,
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, ["observations"])
        .drop("pair")
    )
