"""Run data quality checks on the reports and persist the results."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    trunc,
    when,
)

from vitalstar.functions.numbers import finite_or_null, null_to_zero, percent
from vitalstar.operators import constraints
from vitalstar.operators.columns import named
from vitalstar.operators.constraints import TOLERANCE, Rules
from vitalstar.operators.expectations import check_expectations
from vitalstar.operators.merge import union_all
from vitalstar.plans.layers.cleaned import clean, filter_complete_locations
from vitalstar.plans.loads.audit import audited
from vitalstar.plans.quality.rules import (
    COUNTRY,
    QUALITY_FLAGS,
    check_identity,
    cleaned_layer_rules,
    result_json,
    with_quality_flags,
)
from vitalstar.plans.warehouse import Warehouse
from vitalstar.schema import FACILITY, RAW_LOCATION_COLUMNS, SOURCE_SCHEMA
from vitalstar.settings import DEFAULT_RUN, Run
from vitalstar.sources.tables import literal_rows, read_reports, read_table


def _run_checks(
    warehouse: Warehouse,
    job_name: str,
    run: Run,
    evaluate: Callable[[], DataFrame],
    history_cols: Mapping[str, Column],
) -> DataFrame:
    """Evaluate checks in an audited run and return the stored results.

    Each result is also written to the warehouse's check history, using ``history_cols``.
    """
    run_id = run.run_id(job_name)
    table = f"{job_name}_results"
    id_cols = check_identity(job_name, run, history_cols["check_name"])

    def write_results() -> None:
        results_df = warehouse.store(table, evaluate())
        warehouse.checks.replace_batch(
            results_df.select(*named({**id_cols, **history_cols})), run_id
        )

    audited(warehouse, job_name, run, write_results)
    return warehouse.read(table)


def quality_checkpoint(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Validate the raw reports against the declared expectations and store one result per rule."""
    reports_df = read_table(spark, data_dir, "raw_reports").select(*SOURCE_SCHEMA)
    rules_df = read_table(spark, data_dir, "expectation_rules")
    history_cols = {
        "check_name": concat_ws(":", "rule_id", "expectation_type", "checked_column"),
        "checked_table": lit("raw_reports"),
        "check_passed": col("success"),
        "expectation_suite": col("suite_name"),
        "validation_result": result_json(
            "element_count", "unexpected_count", "unexpected_percent"
        ),
    }
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_checks(
        warehouse,
        "quality_checkpoint",
        run,
        lambda: check_expectations(reports_df, rules_df),
        history_cols,
    )


def _summarize_violations(
    violations_df: DataFrame, rules: Rules, rows_checked: int
) -> DataFrame:
    """Aggregate report-level violations into one summary row per rule."""
    counts_df = violations_df.groupBy("check_name").agg(
        count("*").alias("violations"), F.min("report_id").alias("first_report_id")
    )
    rule_rows = [{"check_name": name} for name in rules]
    rules_df = literal_rows(
        violations_df.sparkSession, rule_rows, {"check_name": "string"}
    )
    return rules_df.join(counts_df, "check_name", "left").select(
        "check_name",
        lit(rows_checked).cast("bigint").alias("rows_checked"),
        null_to_zero("violations").alias("violations"),
        isnull("violations").alias("check_passed"),
        "first_report_id",
    )


def daily_quality_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    country: str = COUNTRY,
) -> DataFrame:
    """Validate the cleaned reports against the built-in rules and log the violations."""
    raw_df = read_reports(spark, data_dir)
    rules = cleaned_layer_rules(country)
    warehouse = Warehouse(spark, warehouse_dir)

    def evaluate() -> DataFrame:
        violations_df = constraints.find_rule_violations(
            clean(raw_df), rules, ["report_id"]
        )
        rows_checked = filter_complete_locations(
            read_table(spark, data_dir, "raw_reports")
        ).count()
        return _summarize_violations(
            warehouse.log("rule_violations", violations_df, run), rules, rows_checked
        )

    history_cols = {
        "check_name": col("check_name"),
        "checked_table": lit("cleaned_reports"),
        "check_passed": col("check_passed"),
        "expectation_suite": lit("daily"),
        "validation_result": result_json(
            col("rows_checked").alias("element_count"),
            col("violations").alias("unexpected_count"),
            "first_report_id",
        ),
    }
    return _run_checks(warehouse, "daily_quality_checks", run, evaluate, history_cols)


def report_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, validity and anomaly flags for each cleaned report."""
    flagged_df = with_quality_flags(clean(read_reports(spark, data_dir)))
    return flagged_df.select("report_id", *QUALITY_FLAGS)


def monthly_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and validity ratios and anomaly counts by ingestion month.

    Ratios are over all ingested reports. One with a missing location is neither complete nor valid.
    """
    raw_df = read_reports(spark, data_dir)
    missing_location_df = raw_df.filter(
        constraints.any_null(RAW_LOCATION_COLUMNS)
    ).select("ingestion_timestamp")
    arrival_month = trunc(col("ingestion_timestamp").cast("date"), "month")
    return (
        union_all([with_quality_flags(clean(raw_df)), missing_location_df])
        .groupBy(arrival_month.alias("arrival_month"))
        .agg(
            count("*").alias("reports"),
            (count_if("is_complete") / count("*")).alias("completeness_ratio"),
            (count_if("is_valid") / count("*")).alias("validity_ratio"),
            count_if("has_anomalies").alias("anomalies"),
        )
    )


def maternal_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose stated maternal death total differs from the sum over causes."""
    total_cols = ("deces_maternels_total", "total_deces_maternels_calcule")
    return (
        clean(read_table(spark, data_dir, "raw_reports"))
        .select("report_id", "region", FACILITY, "periode_date", *total_cols)
        .withColumn("difference", col(total_cols[0]) - col(total_cols[1]))
        .filter(F.abs("difference") >= TOLERANCE)
    )


def audit_rate_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Return the reports whose stated audit rate differs from the rate computed from their counts.

    ``tolerance`` is in percentage points. A rate that is 100 times too large is labelled
    ``hundredfold``, because it can be corrected without contacting the facility. Likewise, a rate
    stated when there were no deaths to audit is labelled ``no_deaths``.
    """
    stated_rate = col("stated_rate")
    computed_rate = col("computed_rate")
    raw_df = read_table(spark, data_dir, "raw_reports")
    raw_df = raw_df.withColumn(
        "stated_rate", finite_or_null(col("proportion_deces_maternels_audites"))
    )
    finding = (
        when(computed_rate.isNull(), "no_deaths")
        .when(
            (computed_rate > 0)
            & (F.abs(stated_rate / 100 - computed_rate) <= tolerance),
            "hundredfold",
        )
        .otherwise("different")
    )
    return (
        clean(raw_df)
        .withColumn(
            "computed_rate", percent("deces_maternels_audites", "deces_maternels_total")
        )
        .filter(F.abs(stated_rate - null_to_zero(computed_rate)) > tolerance)
        .select(
            "report_id", "region", FACILITY, "periode_date", stated_rate, computed_rate
        )
        .withColumn("finding", finding)
    )
