"""Regional trend forecasts and facility-level prediction models."""

from vitalstar.plans.prediction.deaths import (
    maternal_death_risk,
    neonatal_death_prediction,
)
from vitalstar.plans.prediction.trend import regional_trend_forecast

__all__ = [
    "maternal_death_risk",
    "neonatal_death_prediction",
    "regional_trend_forecast",
]
