"""Tests for approximate, iterative and ML jobs against brute-force results and holdout data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
)
from tests.support.tables import make_fact, geography, month, report
from vitalstar.operators.statistics import approximate_quantiles
from vitalstar.plans import prediction, quality
from vitalstar.plans.quality.extremes import SCREENED_MEASURES
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import AGE_BAND_COLUMNS, MEASURES

MONTHS = [
    month(year, month_no) for year in (2022, 2023, 2024) for month_no in range(1, 13)
][:27]
HOLDOUT_START_DATE_KEY = 20231001


def assert_rank_within_tolerance(estimate, percentile, sorted_values):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance
        <= len(sorted_values) * percentile / 100
        <= max_rank + tolerance
    )


def test_approximate_quantiles_ignore_non_numeric_cells(spark, awkward_dir):
    values = defaultdict(list)
    for _, column, _, _, _, number in run_reference_sql(awkward_dir, "raw_cells")[1]:
        values[column] += [] if number is None else [number]
    estimates = quality.approx_measure_quantiles(spark, awkward_dir).collect()
    assert len(estimates) == 5 * len(MEASURES)
    for column, percentile, count, estimate in estimates:
        assert count == len(values[column])
        assert_rank_within_tolerance(estimate, percentile, sorted(values[column]))


def test_approximate_quantiles_stay_within_tolerance_across_partitions(spark):
    range_df = spark.range(200_003, numPartitions=9)
    df = range_df.selectExpr("id * 7919 % 200003 AS v", "int(NULL) AS n")
    for column, percentile, _, estimate in approximate_quantiles(
        df, ["v", "n"], (25, 99)
    ).collect():
        if column == "n":
            assert estimate is None
        else:
            assert_rank_within_tolerance(estimate, percentile, range(200_003))


def reference_outlier_stats(column, values):
    inliers, iterations = values, 0
    while len(inliers) > 1:
        mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= 5 * stddev]
        if not stddev or len(remaining) == len(inliers):
            break
        inliers, iterations = remaining, iterations + 1
    stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    summary = (
        (statistics.fmean(inliers), stddev, min(inliers), max(inliers))
        if inliers
        else [None] * 4
    )
    return column, iterations, len(values) - len(inliers), len(inliers), *summary


def test_outlier_screen_matches_brute_force(spark, data_dir, awkward_dir, empty_dir):
    # Each outlier masks the next smaller one until it is removed.
    deaths = [*(n % 3 for n in range(200)), *(10**power for power in range(2, 10))]
    masked_outliers_dir = data_dir(
        raw_reports=[
            report(n, f"Poste {n}", **{AGE_BAND_COLUMNS[0]: str(d)})
            for n, d in enumerate(deaths)
        ]
    )
    for folder in (awkward_dir, empty_dir, masked_outliers_dir):
        columns, rows = run_reference_sql(folder, "winning_reports")
        values_by_measure = {
            name: [row[columns.index(name)] for row in rows]
            for name in SCREENED_MEASURES
        }
        expected = [
            reference_outlier_stats(
                name, [float(value) for value in values if value is not None]
            )
            for name, values in values_by_measure.items()
        ]
        assert_same_rows(
            quality.iterative_outlier_screen(spark, folder).collect(), expected
        )
    assert expected[0][1:3] == (8, 8)


def simulate_history(holdout_seed):
    """Simulate deaths with per-facility rates and a rainy-season peak. The last facilities open late."""
    train_rng = np.random.default_rng(0)
    holdout_rng = np.random.default_rng(holdout_seed)
    tables = defaultdict(list, time_dimension=MONTHS)
    for geo_key in range(300):
        facility_type, scale = ("Hôpital", 8) if geo_key % 10 == 0 else ("Poste", 0.6)
        base_rate = train_rng.gamma(2, scale / 2)
        tables["geo_dimension"].append(
            geography(geo_key, f"{facility_type} {geo_key}", region="NS"[geo_key % 2])
        )
        for row in MONTHS[21 if geo_key >= 280 else 0 :]:
            rng = train_rng if row["date_key"] < HOLDOUT_START_DATE_KEY else holdout_rng
            expected_deaths = base_rate * (1.3 if 6 <= row["mois"] <= 9 else 1)
            neonatal, maternal = map(
                int, rng.poisson([expected_deaths, expected_deaths / 8])
            )
            fact = make_fact(len(tables["neonatal_facts"]), geo_key, row["date_key"])
            tables["neonatal_facts"].append(fact | {"deces_0_6_jours": neonatal})
            tables["maternal_facts"].append(fact | {"nombre_deces": maternal})
            tables["indicator_facts"].append(fact)
    return tables


def baseline(facts, get_label):
    """Return a predictor using each facility's training mean, or the global mean if it is unseen."""
    train_labels = defaultdict(list)
    for row in facts:
        if row["date_key"] < HOLDOUT_START_DATE_KEY:
            train_labels[row["geo_key"]].append(get_label(row))
    global_mean = np.mean(
        [label for labels in train_labels.values() for label in labels]
    )
    return lambda geo_key: (
        np.mean(train_labels[geo_key]) if geo_key in train_labels else global_mean
    )


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_neonatal_predictions_have_lower_mse_than_baseline(
    spark, data_dir, warehouse_dir
):
    tables = simulate_history(1)
    rows = prediction.neonatal_death_prediction(
        spark, data_dir(**tables), warehouse_dir
    ).collect()
    predict_baseline = baseline(
        tables["neonatal_facts"], lambda row: row["deces_0_6_jours"]
    )
    mse = np.mean([(row.predicted - row.actual) ** 2 for row in rows])
    baseline_mse = np.mean(
        [(predict_baseline(row.geo_key) - row.actual) ** 2 for row in rows]
    )
    assert len(rows) == 300 * 6
    assert mse < baseline_mse
    metrics = Warehouse(spark, warehouse_dir).read("newborn_deaths_evaluations").first()
    assert metrics[2:4] == pytest.approx((mse, baseline_mse))


def test_predictions_are_robust_to_outlier_at_another_facility(spark, data_dir):
    tables = simulate_history(1)
    first_fact, *other_facts = tables["neonatal_facts"]
    outlier_tables = tables | {
        "neonatal_facts": [first_fact | {"deces_0_6_jours": 999}, *other_facts]
    }
    totals = [
        sum(
            row.predicted
            for row in predictions_df.collect()
            if row.geo_key != first_fact["geo_key"]
        )
        for input_tables in (tables, outlier_tables)
        for predictions_df in [
            prediction.neonatal_death_prediction(spark, data_dir(**input_tables))
        ]
    ]
    assert totals[1] == pytest.approx(totals[0], rel=0.03)


def test_maternal_risk_has_higher_auc_than_baseline(spark, data_dir, warehouse_dir):
    tables = simulate_history(1)
    rows = prediction.maternal_death_risk(
        spark, data_dir(**tables), warehouse_dir
    ).collect()
    predict_baseline = baseline(
        tables["maternal_facts"], lambda row: row["nombre_deces"] > 0
    )
    labels = [row.had_death for row in rows]
    auc = area_under_roc([row.risk for row in rows], labels)
    baseline_auc = area_under_roc(
        [predict_baseline(row.geo_key) for row in rows], labels
    )
    assert len(rows) == 300 * 6
    assert auc > baseline_auc
    metrics = Warehouse(spark, warehouse_dir).read("maternal_death_evaluations").first()
    assert metrics[1:3] == pytest.approx((auc, baseline_auc))


@pytest.mark.parametrize(
    "job", [prediction.neonatal_death_prediction, prediction.maternal_death_risk]
)
def test_holdout_labels_do_not_leak_into_scores(spark, data_dir, job):
    rows_a, rows_b = (
        collect_sorted_rows(job(spark, data_dir(**simulate_history(seed))))
        for seed in (1, 2)
    )
    assert [row[2] for row in rows_a] != [row[2] for row in rows_b]
    assert [row[3] for row in rows_a] == pytest.approx([row[3] for row in rows_b])


@pytest.mark.parametrize(
    ("job", "greatest"),
    [
        (prediction.neonatal_death_prediction, math.inf),
        (prediction.maternal_death_risk, 1),
    ],
)
def test_scores_stay_in_range_with_outliers_or_no_history(
    spark, data_dir, awkward_dir, empty_dir, job, greatest
):
    holdout_facts = dict.fromkeys(
        ("neonatal_facts", "indicator_facts"), [make_fact(1, 1)]
    )
    no_history_dir = data_dir(
        geo_dimension=[geography(1)], time_dimension=MONTHS, **holdout_facts
    )
    for folder in (awkward_dir, no_history_dir):
        scores = [row[3] for row in job(spark, folder).collect()]
        assert scores and all(
            math.isfinite(score) and 0 <= score <= greatest for score in scores
        )
    assert job(spark, empty_dir).isEmpty()
