"""Models that predict a monthly facility outcome from history, facility type, region and season.

A facility's ``level`` is its historical mean outcome, smoothed towards the mean of its facility
type when it has little or no history (target encoding). A regression then adjusts that level. The
saved model consists of the historical aggregate tables and the fitted regression.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    substring_index,
    trim,
)

from vitalstar.functions.numbers import null_to_zero
from vitalstar.functions.periods import RAINY_MONTHS
from vitalstar.functions.text import slugify
from vitalstar.schema import FACILITY
from vitalstar.session import run_concurrently
from vitalstar.sources import files
from vitalstar.sources.scratch import materialize

# Grouping columns for which the model saves historical aggregates.
_GROUPINGS = ("kind", "region", "geo_key")
# Keeps the log and logit transforms finite when a level is 0 or 1.
_EPSILON = 1e-4
_RIDGE_PENALTY = 1e-3


def extract_facility_type() -> Column:
    """Extract the facility type (e.g. hospital or health post) from the first word of its name."""
    return slugify(substring_index(trim(FACILITY), " ", 1))


def _smoothed_group_mean(
    group_col: str,
    measure: str,
    prior: Column,
    prior_weight: float,
    leave_own_out: bool = False,
) -> Column:
    """Return a group's historical mean, smoothed with ``prior_weight`` extra months at ``prior``."""
    count, total = (
        null_to_zero(f"{group_col}_history.{measure}.{field}")
        for field in ("cases", "total")
    )
    if leave_own_out:
        count, total = count - 1, total - col(measure)
    return (total + prior * prior_weight) / (count + prior_weight)


@dataclass(frozen=True)
class FacilityModel(ABC):
    """Base class for facility outcome models.

    Input rows are facility-months with ``geo_key``, ``kind``, ``region`` and ``mois``. Training rows
    also have the ``outcome`` and the ``companions``: nullable auxiliary counts whose historical
    means are used as features. The facility-type prior has a weight of ``prior_months`` months
    when smoothing the outcome, and of one month when smoothing the companions.
    """

    prior_months: float
    companions: tuple[str, ...] = ()

    def train(self, train_df: DataFrame, model_dir: str) -> None:
        """Train the model and save it to a new directory."""
        spark = train_df.sparkSession
        measures = ("outcome", *self.companions)

        def write_history(group_col: str) -> None:
            agg_exprs = [
                struct(F.count(name).alias("cases"), F.sum(name).alias("total")).alias(
                    name
                )
                for name in measures
            ]
            history_df = train_df.groupBy(group_col).agg(
                struct(*agg_exprs).alias(f"{group_col}_history")
            )
            history_df.write.parquet(f"{model_dir}/{group_col}")

        outcome_varies = F.min("outcome") < F.max("outcome")
        (has_regression, *means), *_ = run_concurrently(
            spark,
            train_df.agg(
                outcome_varies, *[null_to_zero(avg(name)) for name in measures]
            ).first,
            *[partial(write_history, group_col) for group_col in _GROUPINGS],
        )
        global_means = dict(zip(measures, means))
        # Skip the regression if the outcome is constant; predictions then use the unadjusted level.
        if has_regression:
            features_df = self._with_features(
                train_df, model_dir, global_means, leave_own_out=True
            )
            features_df = materialize(
                features_df.select("features", "level", "outcome"), "examples"
            )
            self._fit(features_df, f"{model_dir}/regression")
        metadata = {"overall": global_means, "has_regression": has_regression}
        files.create_json(spark, f"{model_dir}/model.json", metadata)

    def predict(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add the saved model's ``prediction``, and the facility's unsmoothed mean as ``baseline``."""
        metadata = files.read_json(df.sparkSession, f"{model_dir}/model.json")
        features_df = self._with_features(
            df, model_dir, metadata["overall"], leave_own_out=False
        )
        if metadata["has_regression"]:
            scored_df = self._score(features_df, f"{model_dir}/regression")
        else:
            scored_df = features_df.withColumn("prediction", col("level"))
        history = col("geo_key_history.outcome")
        baseline = coalesce(
            history["total"] / history["cases"], lit(metadata["overall"]["outcome"])
        )
        return scored_df.select(*df.columns, "prediction", baseline.alias("baseline"))

    def _with_features(
        self,
        df: DataFrame,
        model_dir: str,
        global_means: dict[str, float],
        leave_own_out: bool,
    ) -> DataFrame:
        """Add the ``level`` and ``features`` columns.

        During training, ``leave_own_out`` excludes each row from its own facility's history to
        avoid target leakage, since the months being predicted are not in that history either.
        """
        for group_col in _GROUPINGS:
            history_df = df.sparkSession.read.parquet(f"{model_dir}/{group_col}")
            df = df.join(history_df, group_col, "left")
        global_mean = lit(global_means["outcome"])
        prior_weight = self.prior_months
        type_mean = _smoothed_group_mean("kind", "outcome", global_mean, prior_weight)
        level = _smoothed_group_mean(
            "geo_key", "outcome", type_mean, prior_weight, leave_own_out
        )
        features = {
            "rainy": col("mois").isin(*RAINY_MONTHS).cast("double"),
            "of_region": self._scaled(
                _smoothed_group_mean("region", "outcome", global_mean, prior_weight)
            ),
            "of_kind": self._scaled(type_mean),
            "of_facility": self._scaled(level),
        }
        for name in self.companions:
            prior = _smoothed_group_mean("kind", name, lit(global_means[name]), 1)
            features[f"usual_{name}"] = log(
                _smoothed_group_mean("geo_key", name, prior, 1) + _EPSILON
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return assembler.transform(df.withColumns({"level": level, **features}))

    @abstractmethod
    def _scaled(self, level: Column) -> Column:
        """Transform a level to the scale on which the regression's effects are additive."""

    @abstractmethod
    def _fit(self, train_df: DataFrame, path: str) -> None:
        """Fit the regression and save it."""

    @abstractmethod
    def _score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the saved regression's ``prediction``."""


class CountModel(FacilityModel):
    """Predicts counts as the level times a factor, fitted with Huber loss by iterative reweighting."""

    # Above roughly this level, overdispersion contributes more variance than Poisson noise.
    DISPERSION = 20
    # The loss is linear beyond this many standard deviations, so one typo cannot distort the fit.
    # Counts are skewed, so a lower threshold would bias the fit below their mean.
    HUBER_BEND = 10
    REWEIGHTINGS = 2

    def _scaled(self, level: Column) -> Column:
        return log(level + _EPSILON)

    def _fit(self, train_df: DataFrame, path: str) -> None:
        level = col("level") + _EPSILON
        variance = level * (1 + level / self.DISPERSION)
        scaled_residual = F.abs(col("outcome") - level * col("prediction")) / sqrt(
            1 + variance
        )
        weight = (
            level
            * level
            / variance
            / greatest(lit(1), scaled_residual / self.HUBER_BEND)
        )
        regression = LinearRegression(
            weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
        )
        train_df = train_df.withColumn("label", col("outcome") / level)
        fitted_df = train_df.withColumn("prediction", lit(1.0))
        for _ in range(self.REWEIGHTINGS):
            model = regression.fit(
                fitted_df.withColumn("weight", weight).drop("prediction")
            )
            fitted_df = model.transform(train_df)
        model.save(path)

    def _score(self, df: DataFrame, path: str) -> DataFrame:
        factors_df = LinearRegressionModel.load(path).transform(df)
        return factors_df.withColumn(
            "prediction", expr("level * greatest(prediction, 0)")
        )


class EventModel(FacilityModel):
    """Predicts binary outcomes with a logistic regression on the log-odds of the levels."""

    def _scaled(self, level: Column) -> Column:
        return log((level + _EPSILON) / (1 - level + _EPSILON))

    def _fit(self, train_df: DataFrame, path: str) -> None:
        LogisticRegression(labelCol="outcome", regParam=_RIDGE_PENALTY, tol=1e-4).fit(
            train_df
        ).save(path)

    def _score(self, df: DataFrame, path: str) -> DataFrame:
        scored_df = LogisticRegressionModel.load(path).transform(df)
        return scored_df.withColumn(
            "prediction", vector_to_array(col("probability"))[1]
        )
