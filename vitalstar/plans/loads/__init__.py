"""Restartable end-to-end loads from source to star schema."""

from vitalstar.plans.loads.consecutive import batch_quality_stage, second_daily_load
from vitalstar.plans.loads.rebuild import star_schema_rebuild

__all__ = [
    "batch_quality_stage",
    "second_daily_load",
    "star_schema_rebuild",
]
