"""Rail ridership: calendar features, rolling backtests and two-week forecasts."""

from modelframe.plans.ridership.preparation import (
    calendar_features,
    sliding_windows,
    station_components,
    time_split,
)

__all__ = [
    "calendar_features",
    "sliding_windows",
    "station_components",
    "time_split",
]
