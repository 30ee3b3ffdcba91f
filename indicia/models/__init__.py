"""Models over gold data: rate forecasts and municipal profiles."""

from indicia.models.forecast import STATE_CODES, forecast_municipal_rate

__all__ = [
    "STATE_CODES",
    "forecast_municipal_rate",
]
