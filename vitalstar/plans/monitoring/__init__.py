"""Job monitoring based on run history and quality check results."""

from vitalstar.plans.monitoring.check_history import quality_check_trends
from vitalstar.plans.monitoring.runs import run_alerts, run_health_board

__all__ = [
    "quality_check_trends",
    "run_alerts",
    "run_health_board",
]
