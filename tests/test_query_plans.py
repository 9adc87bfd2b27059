"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import inspect
import re

import pytest

from vitalstar.jobs import all_jobs
from vitalstar.plans import dashboards, layers
from vitalstar.plans.layers.cleaned import clean
from vitalstar.plans.layers.silver import to_silver
from vitalstar.sources.tables import read_table

READ_ONLY_JOBS = sorted(
    name
    for name, job in all_jobs().items()
    if "warehouse_dir" not in inspect.signature(job).parameters
)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    large, awkward_dir, plan_of, name
):
    plan = plan_of(all_jobs()[name](large, awkward_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|EvalPython|collect_list|collect_set", plan
    )


def test_clean_and_to_silver_do_not_shuffle(large, awkward_dir, plan_of):
    raw_df = read_table(large, awkward_dir, "raw_reports")
    assert "Exchange" not in plan_of(clean(raw_df)) + plan_of(to_silver(raw_df))
    assert "PushedFilters: [IsNotNull(pays), IsNotNull(region)" in plan_of(
        clean(raw_df)
    )


def test_filtering_and_joining_silver_parses_each_counter_once(
    large, awkward_dir, plan_of
):
    silver_df = to_silver(read_table(large, awkward_dir, "raw_reports")).filter(
        "annee = 2024"
    )
    plan = plan_of(silver_df.join(large.range(9).toDF("report_id"), "report_id"))
    assert plan.count("transform(array(deces_maternels_total") == 1


def test_latest_reports_uses_partial_aggregation_before_shuffle(
    large, awkward_dir, plan_of
):
    plan = plan_of(layers.latest_reports(large, awkward_dir))
    assert "partial_max" in plan and "Window" not in plan


def test_dashboards_prune_unused_columns(large, awkward_dir, plan_of):
    plan = plan_of(dashboards.monthly_trend(large, awkward_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "geo_key:bigint,date_key:bigint,nombre_deces:int",
        "geo_key:bigint,date_key:bigint,deces_0_6_jours:int,deces_7_28_jours:int",
        "date_key:bigint,annee:int,mois:int",
        "geo_key:bigint,region:string",
    }
