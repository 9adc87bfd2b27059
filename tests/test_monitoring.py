"""Edge-case tests for the run health dashboard, alerts and quality check trends."""

from datetime import date, datetime, timedelta

from tests.support.compare import assert_rows
from tests.support.tables import make_check, make_job_run
from vitalstar.plans import monitoring


def make_run_with_duration(run_id, day, seconds, status="success", **overrides):
    start = datetime(2026, 1, day, 2)
    end = None if seconds is None else start + timedelta(seconds=seconds)
    return make_job_run(
        run_id, start_time=start, end_time=end, run_status=status, **overrides
    )


RUNS = [
    make_run_with_duration("early failure", 1, -5, "failed"),
    make_run_with_duration("on the limit", 2, 14_400, records_processed=7),
    make_run_with_duration("a fraction over", 3, 14_400.5, "partial"),
    make_run_with_duration("a second over", 4, 14_401, "failed", records_failed=3),
    make_run_with_duration("quick", 5, 0.5, "FAILED"),
    make_run_with_duration("still running", 31, None, "running"),
]


def test_health_board_durations_include_only_runs_ending_after_start(spark, data_dir):
    unfinished_run = make_run_with_duration(
        "never", 1, None, "failed", job_name="other"
    )
    assert_rows(
        monitoring.run_health_board(spark, data_dir(load_runs=[*RUNS, unfinished_run])),
        "runs failures records_processed median_seconds sla_breaches last_success failures_since",
        (6, 2, 7, 14_400.25, 2, datetime(2026, 1, 2, 2), 1),
        (1, 1, 0, None, 0, None, 1),
    )


def test_alerts_use_whole_seconds_and_count_only_failed_checks(spark, data_dir):
    null_outcome_check = make_check("c", "on the limit", check_passed=None)
    checks = [make_check("a", "quick"), make_check("b", "quick"), null_outcome_check]
    assert_rows(
        monitoring.run_alerts(spark, data_dir(load_runs=RUNS, quality_checks=checks)),
        "run_id severity alert_value",
        ("early failure", "critical", None),
        ("a second over", "critical", 3),
        ("a second over", "warning", 14_401),
        ("still running", "warning", 86_400),
        ("quick", "warning", 2),
    )


def test_validation_result_must_be_a_single_json_document(spark, data_dir):
    valid_json = '{"result": {"element_count": 10, "unexpected_count": 1}}'
    # These suffixes deliberately produce malformed JSON.
    suffixes = (
        ', "x": 1',
        ', "closed": true}',
        '], "closed": true}',
        f", {valid_json}",
        "}",
        " x",
    )
    payloads = [
        valid_json,
        f" {valid_json}\n",
        valid_json[:-1],
        f"[{valid_json}]",
        None,
        *[valid_json + suffix for suffix in suffixes],
    ]
    checks = [
        make_check(str(i), None, validation_result=payload)
        for i, payload in enumerate(payloads)
    ]
    trends_df = monitoring.quality_check_trends(spark, data_dir(quality_checks=checks))
    assert_rows(
        trends_df,
        "checks usable_results element_count unexpected_count",
        (11, 2, 20, 2),
    )


def test_previous_pass_rate_uses_previous_calendar_day(spark, data_dir):
    outcomes = [(1, True), (1, False), (1, None), (2, None), (4, True)]
    checks = [
        make_check(
            str(i), None, check_timestamp=datetime(2026, 1, day), check_passed=passed
        )
        for i, (day, passed) in enumerate(outcomes)
    ]
    assert_rows(
        monitoring.quality_check_trends(spark, data_dir(quality_checks=checks)),
        "check_date checks pass_rate previous_pass_rate",
        (date(2026, 1, 1), 3, 0.5, None),
        (date(2026, 1, 2), 1, None, 0.5),
        (date(2026, 1, 4), 1, 1.0, None),
    )
