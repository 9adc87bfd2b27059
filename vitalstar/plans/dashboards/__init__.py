"""Jobs that build the dashboard tables.

Facts are aggregated by location and month before any window function runs, so window partition
size is bounded by the number of periods or administrative areas, not by the number of facts.
"""

from vitalstar.plans.dashboards.causes import (
    cause_distribution,
    indicator_correlations,
    leading_causes_by_quarter,
)
from vitalstar.plans.dashboards.executive import (
    anomaly_alerts,
    kpi_overview,
    maternal_mortality_ratio,
    monthly_trend,
    neonatal_early_late_rates,
    top_regions_at_risk,
)
from vitalstar.plans.dashboards.geography import (
    facility_drilldown,
    province_map,
    province_month_heatmap,
    region_comparison,
    seasonal_mortality,
)
from vitalstar.plans.dashboards.reporting import (
    audit_backlog,
    coverage_board,
    reporting_completeness,
    reporting_gaps,
    reporting_timeliness,
)

__all__ = [
    "anomaly_alerts",
    "audit_backlog",
    "cause_distribution",
    "coverage_board",
    "facility_drilldown",
    "indicator_correlations",
    "kpi_overview",
    "leading_causes_by_quarter",
    "maternal_mortality_ratio",
    "monthly_trend",
    "neonatal_early_late_rates",
    "province_map",
    "province_month_heatmap",
    "region_comparison",
    "reporting_completeness",
    "reporting_gaps",
    "reporting_timeliness",
    "seasonal_mortality",
    "top_regions_at_risk",
]
