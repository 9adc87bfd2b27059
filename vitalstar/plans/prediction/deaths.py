"""Facility-level death prediction models, evaluated on a time-based holdout set."""

import uuid
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit

from vitalstar.plans.prediction.facility_model import (
    CountModel,
    EventModel,
    FacilityModel,
    extract_facility_type,
)
from vitalstar.plans.star.joins import MONTH_KEYS, StarSchema, newborn_deaths
from vitalstar.plans.warehouse import Warehouse
from vitalstar.session import run_concurrently
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.scratch import materialize
from vitalstar.sources.tables import literal_rows

HOLDOUT_START = date(2023, 10, 1)
NEWBORN_DEATHS_MODEL = CountModel(prior_months=1)
MATERNAL_DEATH_MODEL = EventModel(prior_months=6, companions=("newborn",))


def _train_and_score_holdout(
    warehouse: Warehouse,
    model_name: str,
    model: FacilityModel,
    samples_df: DataFrame,
    hold_out_from: date,
) -> tuple[DataFrame, str]:
    """Train on samples before ``hold_out_from``; return the saved holdout scores and model path."""
    model_path = warehouse.path(f"models/{model_name}/{uuid.uuid4().hex}")
    samples_df = materialize(samples_df, "cases")
    is_train = col("date_jour") < hold_out_from
    model.train(samples_df.filter(is_train), model_path)
    return (
        warehouse.store(
            f"{model_name}_scores",
            model.predict(samples_df.filter(~is_train), model_path),
        ),
        model_path,
    )


def _select_samples(facts_df: DataFrame, *columns: str) -> DataFrame:
    facility_type = extract_facility_type().alias("kind")
    return facts_df.select(
        *MONTH_KEYS, "date_jour", "mois", "region", facility_type, *columns
    )


def neonatal_death_prediction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    hold_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Train a model of neonatal deaths per facility-month and predict the holdout months.

    Logs the mean squared errors of the model and baseline to ``newborn_deaths_evaluations``.
    """
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    label_cols = {
        "actual": newborn_deaths(),
        "outcome": greatest(newborn_deaths(), lit(0)),
    }
    facts_df = StarSchema(spark, warehouse.folder).facts("neonatal_facts")
    samples_df = _select_samples(facts_df.withColumns(label_cols), *label_cols)
    scores_df, model_path = _train_and_score_holdout(
        warehouse, "newborn_deaths", NEWBORN_DEATHS_MODEL, samples_df, hold_out_from
    )
    evaluation_df = scores_df.agg(
        lit(model_path).alias("model"),
        count("*").alias("cases"),
        avg(F.pow(col("prediction") - col("actual"), 2)).alias("mean_squared_error"),
        avg(F.pow(col("baseline") - col("actual"), 2)).alias(
            "baseline_mean_squared_error"
        ),
    )
    warehouse.log("newborn_deaths_evaluations", evaluation_df, run)
    return scores_df.select(*MONTH_KEYS, "actual", col("prediction").alias("predicted"))


def _area_under_roc(scores_df: DataFrame, score_col: str) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="outcome", numBins=0
    )
    return evaluator.evaluate(scores_df)


def maternal_death_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    hold_out_from: date = HOLDOUT_START,
) -> DataFrame:
    """Train a classifier of maternal death risk per facility-month and score the holdout months.

    Maternal deaths are rare, so a facility's past neonatal deaths are a proxy for its caseload.
    Logs the ROC AUC of the model and baseline to ``maternal_death_evaluations``.
    """
    warehouse = Warehouse(spark, warehouse_dir, origin=data_dir)
    star = StarSchema(spark, warehouse.folder)
    had_death = (F.max("nombre_deces") > 0).cast("int")
    labels_df = star.by_facility_month("maternal_facts").agg(had_death.alias("outcome"))
    neonatal_deaths = greatest(newborn_deaths(), lit(0))
    caseload_df = star.by_facility_month("neonatal_facts").agg(
        F.sum(neonatal_deaths).alias("newborn")
    )
    facts_df = (
        star.facts("indicator_facts")
        .join(labels_df, MONTH_KEYS, "left")
        .join(caseload_df, MONTH_KEYS, "left")
        .fillna(0, ["outcome"])
    )
    samples_df = _select_samples(facts_df, "outcome", "newborn")
    scores_df, model_path = _train_and_score_holdout(
        warehouse, "maternal_death", MATERNAL_DEATH_MODEL, samples_df, hold_out_from
    )
    schema = {
        "model": "string",
        "area_under_roc": "double",
        "baseline_area_under_roc": "double",
    }
    auc_values = run_concurrently(
        spark,
        lambda: _area_under_roc(scores_df, "prediction"),
        lambda: _area_under_roc(scores_df, "baseline"),
    )
    evaluation_df = literal_rows(
        spark, [dict(zip(schema, (model_path, *auc_values)))], schema
    )
    warehouse.log("maternal_death_evaluations", evaluation_df, run)
    return scores_df.selectExpr(
        *MONTH_KEYS, "outcome = 1 AS had_death", "prediction AS risk"
    )
