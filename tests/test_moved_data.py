"""Tests that jobs minimize shuffles of wide rows and bound the data processed per task."""

import math
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import collect_sorted_rows
from tests.support.tables import report
from vitalstar import streaming
from vitalstar.operators import groups, merge
from vitalstar.plans import layers, loads, quality
from vitalstar.session import overridden
from vitalstar.sources.tables import read_table

SAMPLE_REPORTS = [
    report(1),
    report(2, region="Sud"),
    report(3, periode="Février 2024", region="Est"),
]


def plan_of(rows):
    with redirect_stdout(StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def get_shuffle_columns(*dfs):
    """Return the input column names of each shuffle in the DataFrames' physical plans."""
    plans = "".join(map(plan_of, dfs))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in shuffle_inputs]


@pytest.fixture
def written(spark, monkeypatch):
    """Yield a lookup of written DataFrames by path substring, with auto-broadcast disabled."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda substring: [df for path, df in writes if substring in path]


def test_semi_join_has_no_false_positives_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(merge, "_SIEVE_WORDS", 2)
    result_df = merge.prefiltered_semi_join(
        spark.range(0, 900, 9), spark.range(800), ["id"]
    )
    assert collect_sorted_rows(result_df, "id") == collect_sorted_rows(
        spark.range(0, 800, 9), "id"
    )


def test_micro_batch_updates_latest_reports_in_one_shuffle(
    spark, data_dir, warehouse_dir, written
):
    streaming.stream_incremental_load(
        spark, data_dir(raw_reports=SAMPLE_REPORTS), warehouse_dir
    )
    assert {len(get_shuffle_columns(df)) for df in written("/latest_reports/")} == {1}
    assert collect_sorted_rows(
        read_table(spark, warehouse_dir, "latest_reports"), "report_id"
    ) == [(2,), (3,)]


def test_same_name_facility_count_reuses_dedup_shuffle(
    spark, data_dir, warehouse_dir, written
):
    loads.star_schema_rebuild(
        spark, data_dir(raw_reports=[*SAMPLE_REPORTS, report(4)]), warehouse_dir
    )
    (shuffle_columns,) = get_shuffle_columns(*written("/winners-"))
    assert "geo_id" not in shuffle_columns
    facts_df = read_table(spark, warehouse_dir, "indicator_facts")
    counts = collect_sorted_rows(facts_df, "date_key", "nombre_formations_reportant")
    assert counts == [(20240201, 1), (20240301, 2)]


def test_cleaning_report_groups_by_digest_instead_of_full_rows(
    spark, data_dir, written
):
    metrics_df = layers.cleaning_validation_report(
        spark, data_dir(raw_reports=[*SAMPLE_REPORTS, report(4)])
    )
    assert {"digest", "outline", "count"} in get_shuffle_columns(
        *written("/cleaned_reports_validation/")
    )
    assert collect_sorted_rows(
        metrics_df.filter("metric = 'duplicates'"), "metric_value"
    ) == [(1.0,)]


def test_quality_score_groups_by_digest_instead_of_full_rows(spark, data_dir):
    input_dir = data_dir(
        raw_reports=[*SAMPLE_REPORTS, report(4), report(5, periode="?")]
    )
    scores_df = quality.overall_quality_score(spark, input_dir)
    assert {"digest", "outline", "count"} in get_shuffle_columns(scores_df)
    scores = scores_df.first()
    assert (scores.uniqueness, scores.completeness) == pytest.approx(
        (4 / 5, 1 - 5 / (5 * 36))
    )


def test_quality_score_avoids_hash_aggregation_on_digest(spark, data_dir):
    scores_df = quality.overall_quality_score(
        spark, data_dir(raw_reports=SAMPLE_REPORTS)
    )
    assert not re.search(r"Keys \[\d+\]: .*digest#", plan_of(scores_df))
    assert sum("digest" in columns for columns in get_shuffle_columns(scores_df)) == 1


@pytest.mark.parametrize(("facts", "tasks"), [(200, 9), (600, 25)])
def test_cube_partition_count_scales_with_input_size(spark, monkeypatch, facts, tasks):
    monkeypatch.setattr(groups, "_CELLS_PER_TASK", 100)
    df = spark.range(facts).selectExpr(
        "id div 2 AS site", "id % 2 AS a", "id % 5 AS b", "1 AS n"
    )
    cube_df = groups.cube_with_distinct(df, ["a", "b"], ["n"], "site")
    assert re.search(
        rf"hashpartitioning\(site#\w+, {tasks}\), REPARTITION_BY_NUM", plan_of(cube_df)
    )
    assert collect_sorted_rows(cube_df.filter("rolled_up = 3"), "n", "members") == [
        (facts, facts // 2)
    ]


def test_stream_dedup_shuffles_reports_only_twice(spark, data_dir, written):
    result_df = streaming.stream_dedup_reports(
        spark, data_dir(raw_reports=[*SAMPLE_REPORTS, report(4)])
    )
    assert sorted(row.geo_id.split("_")[1] for row in result_df.collect()) == [
        "est",
        "nord",
        "sud",
    ]
    assert written("/arrivals-") and not get_shuffle_columns(*written("/arrivals-"))
    for df in written("/distinct_reports/"):
        digest_shuffle_columns, month_shuffle_columns = get_shuffle_columns(df)
        assert (
            "digest" in digest_shuffle_columns
            and not {"digest", "geo_id"} & month_shuffle_columns
        )
