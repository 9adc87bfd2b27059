"""Job health metrics and run alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from vitalstar.functions.numbers import null_to_zero, total
from vitalstar.functions.periods import seconds_between
from vitalstar.operators.groups import with_group_totals
from vitalstar.operators.statistics import describe
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.tables import read_table

# SLA: a run must complete within four hours.
SLA_SECONDS = 4 * 60 * 60


def _has_status(status: str) -> Column:
    return col("run_status") == status


def run_health_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures, records processed, durations and SLA breaches per job."""
    elapsed_seconds = seconds_between(col("start_time"), col("end_time"))
    runs_df = read_table(spark, data_dir, "load_runs")
    runs_df = runs_df.withColumn(
        "seconds", when(elapsed_seconds >= 0, elapsed_seconds.cast("double"))
    )
    start_time = col("start_time")
    last_success = col("last_success")
    success_time = when(_has_status("success"), start_time)
    is_unresolved_failure = _has_status("failed") & (
        last_success.isNull() | (start_time > last_success)
    )
    counts_df = (
        with_group_totals(
            runs_df, ["job_name"], "run_id", last_success=(F.max, success_time)
        )
        .groupBy("job_name", "last_success")
        .agg(
            count("*").alias("runs"),
            count_if(_has_status("success")).alias("successes"),
            count_if(_has_status("failed")).alias("failures"),
            total("records_processed").alias("records_processed"),
            count_if(col("seconds") > SLA_SECONDS).alias("sla_breaches"),
            count_if(is_unresolved_failure).alias("failures_since"),
        )
    )
    return counts_df.join(
        describe(runs_df, ["seconds"], by=["job_name"]), "job_name"
    ).selectExpr(
        "job_name",
        "runs",
        "successes",
        "failures",
        "records_processed",
        "sla_breaches",
        "mean AS mean_seconds",
        "p50 AS median_seconds",
        "max_value AS max_seconds",
        "last_success",
        "failures_since",
    )


def _alert(name: str, severity: str, condition: Column, value: Column) -> Column:
    return struct(
        lit(name).alias("alert"),
        lit(severity).alias("severity"),
        condition.alias("raised"),
        value.cast("bigint").alias("alert_value"),
    )


def run_alerts(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return alerts for failed runs, SLA breaches and runs with failed quality checks.

    The duration of an in-progress run is measured up to ``run.timestamp``.
    """
    checks_df = read_table(spark, data_dir, "quality_checks")
    failed_checks_df = checks_df.filter("NOT check_passed").groupBy("run_id").count()
    end_time = coalesce("end_time", when(_has_status("running"), run.timestamp))
    elapsed_seconds = floor(seconds_between(col("start_time"), end_time))
    alerts = array(
        _alert("run_failed", "critical", _has_status("failed"), col("records_failed")),
        _alert(
            "sla_exceeded", "warning", elapsed_seconds > SLA_SECONDS, elapsed_seconds
        ),
        _alert("data_anomaly", "warning", null_to_zero("count") > 0, col("count")),
    )
    return (
        read_table(spark, data_dir, "load_runs")
        .join(failed_checks_df, "run_id", "left")
        .select("run_id", "job_name", inline(alerts))
        .filter("raised")
        .select("run_id", "alert", "severity", "job_name", "alert_value")
    )
