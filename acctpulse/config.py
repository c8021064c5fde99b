"""Run parameters of the health score: period, weights, cut-offs and check tolerances.

Every operator takes a :class:`HealthConfig`; the defaults reproduce the standard
monthly scoring of calendar 2025.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class HealthConfig:
    # Reporting period, both ends inclusive. It must start on a month's first day.
    period_start: date = date(2025, 1, 1)
    period_end: date = date(2025, 12, 31)

    # Composite weights in whole percent, in the order consumption, deployment,
    # stability, expansion, trend. They must sum to 100.
    weights_pct: tuple[int, int, int, int, int] = (25, 25, 20, 15, 15)

    # Status cut-offs on the unrounded weighted sum: Healthy, Monitor, At Risk, Critical.
    status_cutoffs: tuple[float, float, float, float] = (80.0, 65.0, 50.0, 35.0)
    # Rollups count an account as at risk below this score.
    at_risk_below: float = 50.0

    # Consumption: ratio cap, overage threshold and the penalty applied above it.
    consumption_cap: float = 1.10
    overage_threshold: float = 1.20
    overage_penalty: float = 0.85

    # Expansion: cap on current ARR over original ARR.
    expansion_cap: float = 1.5

    # Snapshot colour values: Green, Yellow; anything else scores the third.
    colour_values: tuple[int, int, int] = (100, 60, 20)

    # Trend bands: ratio cut-offs (strictly greater than) and the band scores.
    trend_cutoffs: tuple[float, float, float, float] = (0.05, 0.0, -0.05, -0.15)
    trend_bands: tuple[float, float, float, float, float] = (100.0, 75.0, 50.0, 25.0, 0.0)

    # Spike-and-drop rule: first-month share above which an account is flagged,
    # and the multiplier applied to a flagged account's trend score.
    spike_share: float = 0.70
    anomaly_multiplier: float = 0.5

    # Defaults for dimensions with no input.
    default_stability: float = 50.0
    default_trend: float = 50.0
    default_expansion: float = 66.67

    # Row-level trend and anomaly features need at least this many usage rows.
    min_rows: int = 7

    # Isolation forest.
    contamination: float = 0.05
    seed: int = 42
    n_trees: int = 100
    max_samples: int = 256

    # Point-in-time trend window in days.
    trailing_days: int = 120

    # Data-quality tolerances: orphan ids with this prefix are expected test rows,
    # and up to this many future-dated rows only flag.
    tolerated_orphan_prefix: str = "GHOST_"
    tolerated_future_rows: int = 200

    # Trend source of the score: "monthly" (default), "daily" or "trailing";
    # anomaly source: "spike" (default) or "forest".
    trend_method: str = "monthly"
    anomaly_method: str = "spike"


    def __post_init__(self) -> None:
        if self.period_start.day != 1:
            raise ValueError("period_start must be the first day of a month")
        if self.period_end < self.period_start:
            raise ValueError("period_end is before period_start")
        if sum(self.weights_pct) != 100:
            raise ValueError("weights_pct must sum to 100")
        if self.trend_method not in ("monthly", "daily", "trailing"):
            raise ValueError(f"unknown trend_method {self.trend_method!r}")
        if self.anomaly_method not in ("spike", "forest"):
            raise ValueError(f"unknown anomaly_method {self.anomaly_method!r}")

    @property
    def first_month(self) -> date:
        return self.period_start

    @property
    def last_month(self) -> date:
        return self.period_end.replace(day=1)

    @property
    def n_months(self) -> int:
        return (self.last_month.year - self.first_month.year) * 12 + (
            self.last_month.month - self.first_month.month
        ) + 1

    @property
    def n_days(self) -> int:
        return (self.period_end - self.period_start).days + 1

    def with_(self, **changes) -> "HealthConfig":
        return replace(self, **changes)


DEFAULT = HealthConfig()
