"""Data quality: profiling, declarative and built-in checks, outlier detection and key integrity."""

from vitalstar.plans.quality.checks import (
    audit_rate_reconciliation,
    daily_quality_checks,
    maternal_total_reconciliation,
    monthly_quality_metrics,
    quality_checkpoint,
    report_quality_flags,
)
from vitalstar.plans.quality.consistency import (
    fact_snapshot_diff,
    geo_hierarchy_check,
    place_spelling_variants,
)
from vitalstar.plans.quality.extremes import (
    extreme_outlier_check,
    iterative_outlier_screen,
)
from vitalstar.plans.quality.integrity import (
    foreign_key_violations,
    unique_key_violations,
    warehouse_constraint_checks,
    warehouse_schema_report,
)
from vitalstar.plans.quality.profiles import (
    approx_measure_quantiles,
    counter_coercion_audit,
    describe_measures,
    domain_profile,
    duplicate_reports,
    overall_quality_score,
    raw_profile_report,
)

__all__ = [
    "approx_measure_quantiles",
    "audit_rate_reconciliation",
    "counter_coercion_audit",
    "daily_quality_checks",
    "describe_measures",
    "domain_profile",
    "duplicate_reports",
    "extreme_outlier_check",
    "fact_snapshot_diff",
    "foreign_key_violations",
    "geo_hierarchy_check",
    "iterative_outlier_screen",
    "maternal_total_reconciliation",
    "monthly_quality_metrics",
    "overall_quality_score",
    "place_spelling_variants",
    "quality_checkpoint",
    "raw_profile_report",
    "report_quality_flags",
    "unique_key_violations",
    "warehouse_constraint_checks",
    "warehouse_schema_report",
]
