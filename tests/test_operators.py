"""Tests for the reusable operators against brute-force and hand-computed results."""

import logging
import math
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df
from vitalstar.operators import columns, constraints, merge
from vitalstar.operators.components import connected_components
from vitalstar.operators.diff import dataset_diff
from vitalstar.operators.groups import latest_per_key, with_group_totals
from vitalstar.operators.statistics import describe

FACT_SCHEMA = "key int, deaths int, batch string"


def test_conform_to_schema_casts_reorders_and_fills_defaults(spark):
    df = create_df(spark, "b string, extra int, a string", ("1.005", 0, None))
    schema = {"a": "int", "b": "decimal(3,2)", "c": "date", "d": "boolean"}
    conformed_df = columns.conform_to_schema(
        df, schema, {"a": 0, "c": merge.OPEN_END_DATE}
    )
    assert dict(conformed_df.dtypes) == schema
    assert list(map(str, conformed_df.first())) == ["0", "1.01", "9999-12-31", "None"]


def test_missing_and_mistyped_columns_fail_but_extra_columns_warn(spark, caplog):
    df = create_df(spark, FACT_SCHEMA)
    schema_diff = columns.compare_schema(
        df, {"key": "bigint", "deaths": "int", "month": "date"}
    )
    assert schema_diff == columns.SchemaDifference(["month"], ["batch"], ["key"])
    with pytest.raises(ValueError, match="month"):
        columns.validate_schema(df, ["key", "month"])
    with caplog.at_level(logging.WARNING):
        columns.validate_schema(df, ["key", "deaths"])
    assert "batch" in caplog.text


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    versions = [(1, 2, 1, 5), (1, 2, 2, None), (1, 1, 9, 7)]
    df = create_df(spark, "key int, at int, id int, v int", *versions)
    latest_df = latest_per_key(df, ["key"], ["at", "id"], count("*").alias("n"))
    assert collect_sorted_rows(latest_df, "id", "v", "n") == [(2, None, 3)]


def test_group_totals_match_window_aggregates_on_skewed_keys(spark):
    skewed_key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 700 END")
    df = spark.range(30_000).withColumn("key", skewed_key)
    totals_df = with_group_totals(
        df, ["key"], "id", low=(F.min, "id"), size=(F.sum, lit(1))
    )
    expected_df = df.selectExpr(
        "*",
        "if(key IS NULL, NULL, min(id) OVER (PARTITION BY key)) AS low",
        "if(key IS NULL, NULL, count(*) OVER (PARTITION BY key)) AS size",
    )
    assert dataset_diff(expected_df, totals_df).isEmpty()


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def assign_keys(num_partitions):
        df = spark.range(40_000, numPartitions=num_partitions)
        return dict(merge.with_surrogate_key(df, "key", ["id"], above=2**40).collect())

    keys_by_id = assign_keys(1)
    assert len(set(keys_by_id.values())) == 40_000
    assert min(keys_by_id.values()) > 2**40
    assert keys_by_id == assign_keys(7)


def test_upsert_updates_only_listed_columns_including_nulls(spark):
    target_df = create_df(
        spark, FACT_SCHEMA, (1, 5, "old"), (2, 5, None), (3, 5, "old")
    )
    source_df = create_df(
        spark,
        FACT_SCHEMA,
        (1, None, "new"),
        (2, 0, "new"),
        (4, 1, "new"),
        (5, 0, "new"),
    )
    merged_df = merge.upsert(
        target_df, source_df, ["key"], ["deaths"], insert_when=col("deaths") > 0
    )
    assert collect_sorted_rows(merged_df) == [
        (1, None, "old"),
        (2, 0, None),
        (3, 5, "old"),
        (4, 1, "new"),
    ]


def test_upsert_assigns_surrogate_keys_only_to_inserts_in_one_shuffle_and_sort(
    spark, capsys
):
    target_df = spark.range(30_000).selectExpr(
        "-id AS row_id", "id AS key", "0L AS deaths"
    )
    source_df = spark.range(60_000).selectExpr("id AS key", "1L AS deaths")
    merged_df = merge.upsert(
        target_df, source_df, ["key"], ["deaths"], new_keys={"row_id": 5}
    )
    merged_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    inserts_df = merge.with_surrogate_key(
        source_df.filter("key >= 30000"), "row_id", ["key"], above=5
    )
    expected_df = target_df.withColumn("deaths", col("deaths") + 1).unionByName(
        inserts_df
    )
    assert dataset_diff(merged_df, expected_df).isEmpty()


def test_upsert_rejects_duplicate_source_keys(spark):
    source_df = create_df(spark, FACT_SCHEMA, (1, 1, "new"), (1, 2, "new"))
    with pytest.raises(PySparkException, match="Repeated source key"):
        merge.upsert(
            create_df(spark, FACT_SCHEMA), source_df, ["key"], ["deaths"]
        ).collect()


def test_insert_if_absent_skips_existing_keys_and_deduplicates(spark):
    source_df = create_df(
        spark, FACT_SCHEMA, (1, 9, "new"), (2, 9, "new"), (2, 9, "new")
    )
    merged_df = merge.insert_if_absent(
        create_df(spark, FACT_SCHEMA, (1, 5, "old")), source_df, ["key"]
    )
    assert collect_sorted_rows(merged_df) == [(1, 5, "old"), (2, 9, "new")]


def test_union_batches_aligns_columns_and_adds_batch_id(spark):
    batches = {
        "one": create_df(spark, "a int", (1,)),
        "two": create_df(spark, "b int, a int", (2, 1)),
    }
    union_df = merge.union_batches(batches)
    assert collect_sorted_rows(union_df, "batch_id", "a", "b") == [
        ("one", 1, None),
        ("two", 1, 2),
    ]


def test_dataset_diff_compares_rows_and_duplicate_counts_ignoring_order(spark):
    before_df = create_df(spark, "a int, b string", (1, None), (1, None), (2, "x"))
    after_df = create_df(spark, "b string, a int", ("x", 2), (None, 1), ("y", 3))
    assert collect_sorted_rows(dataset_diff(before_df, after_df)) == [
        (1, None, 2, 1),
        (3, "y", 0, 1),
    ]


def test_describe_matches_numpy_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    groups = {
        "spread": [rng.gauss(1e6, 1) for _ in range(3001)],
        "hot": [rng.choice((0.0, 0.0, rng.random())) for _ in range(1000)],
        None: [-3.0, 0.0, 7.5, 8.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("hot", math.inf), ("none", math.nan), ("none", None), ("one", 0.1)]
    expected = [
        (
            name,
            "v",
            len(v),
            *map(
                float, (np.mean(v), np.std(v, ddof=1), *np.percentile(v, percentiles))
            ),
        )
        for name, v in groups.items()
        for percentiles in [(0, 25, 50, 75, 100)]
    ]
    expected += [("none", "v", 0, *[None] * 7), ("one", "v", 1, 0.1, None, *[0.1] * 5)]
    stats_df = describe(
        create_df(session, "g string, v double", *rows), ["v"], by=["g"]
    )
    assert_same_rows(stats_df.collect(), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(3).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((2000, spoke) for spoke in range(1000, 1500))]
    edges += [(7, 7), (8, None), (10, 9), (9, 10)]
    roots_df = connected_components(
        create_df(spark, "a bigint, b bigint", *edges), "a", "b"
    )
    expected = dict.fromkeys(range(101, 400), 100) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert sorted(map(tuple, roots_df.collect())) == sorted(
        (expected | {10: 9}).items()
    )


def test_nulls_violate_only_rules_with_nulls_fail(spark):
    df = create_df(
        spark, "n int, status string", (None, None), (13, "lost"), (12, "ok")
    )
    rules = {
        "lenient": constraints.out_of_range("n", 1, 12),
        "strict": constraints.out_of_range("n", 1, 12, nulls_fail=True),
        "in_set": constraints.not_in("status", ["ok"]),
        "positive": constraints.any_negative(["n"]),
    }
    violations = collect_sorted_rows(
        constraints.check_rules(df, rules), "check_name", "violations"
    )
    assert dict(violations) == {"lenient": 1, "strict": 2, "in_set": 1, "positive": 0}


def test_calendar_fields_and_totals_are_validated_against_source_columns(spark):
    schema = "id int, day date, annee int, mois int, trimestre int, semestre int, total double"
    july = date(2024, 7, 1)
    df = create_df(
        spark, schema, (1, july, 2024, 7, 3, 2, 10.0), (2, july, 2024, 7, 5, 2, 12.02)
    )
    rules = {
        "range": constraints.invalid_calendar_fields(),
        "date": constraints.calendar_date_mismatch("day"),
        "sum": constraints.differs_from_sum("total", ["mois", "trimestre"]),
    }
    violations_df = constraints.find_rule_violations(df, rules, ["id"])
    assert collect_sorted_rows(violations_df) == [(2, "date"), (2, "range"), (2, "sum")]


def test_require_unique_error_includes_duplicate_key(spark):
    df = create_df(spark, FACT_SCHEMA, (41, 1, "a"), (41, 2, "a"), (2, 3, "a"))
    constraints.require_unique(df, ["key", "deaths"])
    with pytest.raises(constraints.ConstraintViolation, match="41"):
        constraints.require_unique(df, ["key"])
