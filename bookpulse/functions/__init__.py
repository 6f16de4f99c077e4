"""Column expressions used by the operators; all are built-in Spark expressions."""

from bookpulse.functions.columns import (
    DEFAULT_APP_VERSION,
    MAX_SESSION_HOURS,
    WEEKDAY_LABELS_RU,
    genre_tokens,
    hours_in_range,
    lenient_date,
    round_half_up,
    valid_session_hours,
    weekday_label,
)
from bookpulse.functions.quantiles import exact_lower_median, lower_median_by_group

__all__ = [
    "DEFAULT_APP_VERSION",
    "MAX_SESSION_HOURS",
    "WEEKDAY_LABELS_RU",
    "exact_lower_median",
    "genre_tokens",
    "hours_in_range",
    "lenient_date",
    "lower_median_by_group",
    "round_half_up",
    "valid_session_hours",
    "weekday_label",
]
