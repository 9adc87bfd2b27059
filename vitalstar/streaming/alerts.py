"""Streaming alerts that join failed quality checks to their load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery

from vitalstar.functions.periods import seconds_between
from vitalstar.operators.merge import anti_join, union_all
from vitalstar.plans.monitoring.runs import SLA_SECONDS
from vitalstar.plans.warehouse import Warehouse
from vitalstar.sources.scratch import materialize
from vitalstar.streaming.runner import arrivals, start

_RUN_SCHEMA = {"run_id": "string", "job_name": "string", "run_status": "string"}
_CHECK_SCHEMA = {"check_id": "string", "run_id": "string", "check_name": "string"}


def _join_within_sla_window(runs_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    elapsed_seconds = seconds_between(col("start_time"), col("check_timestamp"))
    matched_df = checks_df.join(runs_df, "run_id").filter(
        elapsed_seconds.between(0, SLA_SECONDS)
    )
    return matched_df.withColumn("seconds_after_start", floor(elapsed_seconds))


def start_check_alerts(
    runs_df: DataFrame,
    checks_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each failed check to ``check_alerts`` once its run has also arrived.

    Either side may be arbitrarily late. State tables hold the first record of each run and the
    unmatched checks, so each micro-batch uses a batch join in which Spark can split skewed keys.
    """
    runs_table = warehouse.batches(
        "check_alert_runs", {**_RUN_SCHEMA, "start_time": "timestamp_ntz"}
    )
    queue_table = warehouse.table(
        "check_alert_queue", {**_CHECK_SCHEMA, "check_timestamp": "timestamp_ntz"}
    )
    alerts_table = warehouse.batches(
        "check_alerts",
        {**_CHECK_SCHEMA, **_RUN_SCHEMA, "seconds_after_start": "bigint"},
    )
    alerts_table.create()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        """Write alerts before dequeuing their checks. Each write is safe to replay."""
        batch_df = materialize(batch_df, "runs-and-checks")
        new_runs_df = batch_df.filter("check_id IS NULL").dropDuplicates(["run_id"])
        runs_table.append(
            anti_join(runs_table.read(), new_runs_df, ["run_id"]), batch_id
        )
        new_checks_df = batch_df.filter("check_id IS NOT NULL").select(
            *queue_table.layout
        )
        pending_df = queue_table.read().unionByName(new_checks_df)
        alerts_table.append(
            _join_within_sla_window(runs_table.read(), pending_df), batch_id
        )
        queue_table.replace(
            anti_join(runs_table.read(), pending_df, ["run_id"]).distinct()
        )

    failed_df = checks_df.filter(
        "NOT check_passed AND run_id IS NOT NULL AND check_timestamp IS NOT NULL"
    )
    events_df = union_all(
        [runs_df.select(*runs_table.layout), failed_df.select(*queue_table.layout)]
    )
    return start(
        events_df, warehouse, "check_alerts", process_batch, every=trigger_interval
    )


def stream_run_check_join(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join failed checks to their runs within the SLA window, regardless of arrival order."""
    warehouse = Warehouse(spark, warehouse_dir)
    runs_df, checks_df = (
        arrivals(warehouse, data_dir, t) for t in ("load_runs", "quality_checks")
    )
    start_check_alerts(runs_df, checks_df, warehouse).awaitTermination()
    return warehouse.read("check_alerts")
