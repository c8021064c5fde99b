"""Column-level helpers: rounding, bands, labels and exact regression sums."""

from .columns import (
    STATUS_LABELS,
    as_double,
    colour_value,
    day_bit,
    day_index,
    days_in_month,
    halve_if,
    hundredths,
    in_period,
    month_index,
    month_start,
    r1,
    r2,
    regression_slope,
    safe_ratio,
    score_decimal,
    status_from_weighted,
    trend_band,
)

__all__ = [
    "STATUS_LABELS",
    "as_double",
    "colour_value",
    "day_bit",
    "day_index",
    "days_in_month",
    "halve_if",
    "hundredths",
    "in_period",
    "month_index",
    "month_start",
    "r1",
    "r2",
    "regression_slope",
    "safe_ratio",
    "score_decimal",
    "status_from_weighted",
    "trend_band",
]
