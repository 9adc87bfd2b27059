"""Two consecutive daily loads: incremental changes and per-batch quality check results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, when

from vitalstar.functions.numbers import null_to_zero
from vitalstar.functions.periods import date_key
from vitalstar.operators.merge import union_batches
from vitalstar.plans.extraction.extract import Inbox
from vitalstar.plans.loads.daily import Scope, load_workbooks
from vitalstar.plans.quality.batch import batch_checks
from vitalstar.plans.quality.rules import COUNTRY
from vitalstar.plans.star.dimensions import filter_current_versions
from vitalstar.plans.star.facts import NEONATAL
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import FACILITY
from vitalstar.settings import DEFAULT_RUN, Run


def _load_two_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    first_run: Run,
    scope: Scope,
) -> tuple[Warehouse, Run]:
    """Run two daily loads sharing only the warehouse. Day two's input includes day one's files."""
    second_run = Run.at(first_run.time + timedelta(days=1))
    warehouse = load_workbooks(
        spark, data_dir, warehouse_dir, first_run, origin=data_dir, scope=scope
    )
    combined_inbox = Inbox(data_dir, ("report_workbooks", "next_day_workbooks"))
    return (
        load_workbooks(
            spark, combined_inbox, warehouse.folder, second_run, scope=scope
        ),
        second_run,
    )


def second_daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run two consecutive daily loads and return each neonatal fact with the day it came from.

    Corrections supersede older reports. Previously ingested files add no rows, and failed files
    are retried.
    """
    warehouse, second_run = _load_two_days(spark, data_dir, warehouse_dir, run, Scope())
    join_keys = [FACILITY, "date_key"]
    month_key = date_key("periode_date").alias("date_key")
    runs_by_column = {"rows_day_one": run, "rows_day_two": second_run}
    count_exprs = [
        count_if(daily_run.owns_row()).alias(name)
        for name, daily_run in runs_by_column.items()
    ]
    row_counts_df = (
        warehouse.silver.read().groupBy(FACILITY, month_key).agg(*count_exprs)
    )
    source_day = (
        when(run.owns_row(), 1).when(second_run.owns_row(), 2).alias("winning_day")
    )
    latest_df = warehouse.latest.read().select(FACILITY, month_key, source_day)
    facts_df = warehouse.read(NEONATAL.table).join(
        filter_current_versions(warehouse.geography.read()), "geo_key"
    )
    return (
        facts_df.select(*join_keys, "region", *NEONATAL.measures, "batch_id")
        .join(row_counts_df, join_keys, "left")
        .join(latest_df, join_keys, "left")
        .withColumns({name: null_to_zero(name) for name in runs_by_column})
    )


def batch_quality_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    country: str = COUNTRY,
) -> DataFrame:
    """Run two daily loads with the quality stage enabled and return each batch's check results."""
    scope = Scope(checked_country=country)
    warehouse, second_run = _load_two_days(spark, data_dir, warehouse_dir, run, scope)
    checks_by_batch = {
        daily_run.batch_id: batch_checks(warehouse, scope.job_name, daily_run)
        for daily_run in (run, second_run)
    }
    return union_batches(checks_by_batch).select(
        "batch_id", *checks_by_batch[run.batch_id].columns
    )
