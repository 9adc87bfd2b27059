"""The star schema: dimensions, facts, marts and their backup."""

from vitalstar.plans.star.backup import warehouse_backup_restore
from vitalstar.plans.star.dimensions import (
    geo_dimension_load,
    geo_dimension_scd2,
    time_dimension_load,
)
from vitalstar.plans.star.history import (
    facility_identity_groups,
    facts_by_facility_identity,
    geo_history_from_reports,
    restate_to_current_geography,
)

__all__ = [
    "facility_identity_groups",
    "facts_by_facility_identity",
    "geo_dimension_load",
    "geo_dimension_scd2",
    "geo_history_from_reports",
    "restate_to_current_geography",
    "time_dimension_load",
    "warehouse_backup_restore",
]
