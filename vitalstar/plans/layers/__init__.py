"""Jobs that process raw reports through the bronze, cleaned and silver layers."""

from vitalstar.plans.layers.bronze import bronze_load
from vitalstar.plans.layers.cleaned import (
    clean_reports,
    cleaning_validation_report,
    normalize_geography,
    parse_period_labels,
)
from vitalstar.plans.layers.latest import (
    late_report_backfill,
    latest_reports,
    source_file_lineage,
)
from vitalstar.plans.layers.models import region_year_totals, windowed_layer_models
from vitalstar.plans.layers.silver import quarantine_reports, silver_load

__all__ = [
    "bronze_load",
    "clean_reports",
    "cleaning_validation_report",
    "late_report_backfill",
    "latest_reports",
    "normalize_geography",
    "parse_period_labels",
    "quarantine_reports",
    "region_year_totals",
    "silver_load",
    "source_file_lineage",
    "windowed_layer_models",
]
