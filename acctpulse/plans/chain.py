"""The scoring chain as one lazily built set of DataFrames.

``ScoreChain`` wires the operators together once per input and configuration:

    contracts - contract_months - active_contracts ---------------------------+
    usage - monthly_usage - monthly_consumption +----------------------------- base - dimensions
                                                +- engagement_trend (flag) --/        |
    health_snapshots - stability_score -----------------------------------------------+
                                        account_health_monthly - rep_health_monthly - reports

Each stage is built on first access and reused, so a query that needs several stages
plans them from the same sub-plans (Spark reuses identical exchanges within a query).
Nothing here triggers a Spark action except the isolation-forest fit.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import halve_if
from ..operators import forest, scoring, staging, trend
from ..sources import Sources


class ScoreChain:
    def __init__(self, sources: Sources, cfg: HealthConfig = DEFAULT):
        self.src = sources
        self.cfg = cfg

    # -- staging -----------------------------------------------------------------
    @cached_property
    def contract_months(self) -> DataFrame:
        return staging.contract_months(self.src["contracts"], self.cfg)

    @cached_property
    def active_contracts(self) -> DataFrame:
        return staging.active_contracts(self.contract_months)

    @cached_property
    def clean_usage(self) -> DataFrame:
        return staging.clean_usage(self.src["usage_logs"], self.src["accounts"], self.cfg)

    @cached_property
    def daily(self) -> DataFrame:
        """Known-account, in-period usage per account-day."""
        return staging.daily_usage(self.src["usage_logs"], self.src["accounts"], self.cfg)

    @cached_property
    def spans(self) -> DataFrame:
        """Known-account, in-period usage per account and span between window starts."""
        return staging.span_usage(self.src["usage_logs"], self.src["accounts"], self.cfg)

    @cached_property
    def row_sums(self) -> DataFrame:
        """Known-account, in-period usage per account-month, with the sums over its rows."""
        return staging.monthly_usage(self.src["usage_logs"], self.src["accounts"], self.cfg, row_sums=True)

    @cached_property
    def monthly_consumption(self) -> DataFrame:
        """Taken from whatever usage table the configured methods need anyway, so that a
        query scans usage once."""
        if self.cfg.trend_method == "trailing":
            return staging.monthly_consumption_from_spans(self.spans)
        if self.cfg.trend_method == "daily" or self.cfg.anomaly_method == "forest":
            return staging.monthly_consumption_from_months(self.row_sums)
        return staging.monthly_consumption(self.src["usage_logs"], self.src["accounts"], self.cfg)

    @cached_property
    def account_month_base(self) -> DataFrame:
        return staging.account_month_base(self.active_contracts, self.monthly_consumption)

    # -- trend -------------------------------------------------------------------
    @cached_property
    def monthly_trend(self) -> DataFrame:
        return trend.monthly_trend(self.monthly_consumption, self.cfg)

    @cached_property
    def trend_band(self) -> DataFrame:
        return trend.trend_band(self.monthly_trend, self.cfg)

    @cached_property
    def spike_drop_flag(self) -> DataFrame:
        return trend.spike_drop_flag(self.monthly_consumption, self.cfg)

    @cached_property
    def engagement_trend(self) -> DataFrame:
        return trend.engagement_trend(self.monthly_consumption, self.cfg)

    @cached_property
    def daily_trend(self) -> DataFrame:
        return trend.daily_trend(self.row_sums, self.cfg)

    @cached_property
    def trailing_trend(self) -> DataFrame:
        return trend.trailing_trend(self.spans, self.cfg)

    @cached_property
    def anomaly_features(self) -> DataFrame:
        return trend.anomaly_features(self.row_sums, self.cfg)

    @cached_property
    def isolation_forest_flags(self) -> DataFrame:
        return forest.isolation_forest_flags(self.anomaly_features, self.cfg)

    # -- trend dimension by method ---------------------------------------------
    def _spike_flags(self) -> DataFrame:
        return self.engagement_trend.select("account_id", F.coalesce("anomaly_flag", F.lit(False)).alias("flag"))

    @cached_property
    def trend_dimension(self) -> DataFrame:
        """``trend_score`` and ``anomaly_flag`` per account (or account-month) for the
        configured trend and anomaly methods."""
        cfg = self.cfg
        if cfg.trend_method == "monthly" and cfg.anomaly_method == "spike":
            return self.engagement_trend.select(
                "account_id", "trend_score", F.coalesce("anomaly_flag", F.lit(False)).alias("anomaly_flag")
            )
        if cfg.anomaly_method == "forest":
            flags = self.isolation_forest_flags.select("account_id", F.col("anomaly_flag").alias("flag"))
        else:
            flags = self._spike_flags()

        if cfg.trend_method == "monthly":
            raw = self.trend_band.select("account_id", "raw_trend_score")
            keys = ["account_id"]
        elif cfg.trend_method == "daily":
            raw = trend.daily_trend_score(self.daily_trend, cfg)
            keys = ["account_id"]
        else:
            months = self.active_contracts.select("account_id", "month_start")
            tt = self.trailing_trend.select("account_id", "month_start", "raw_trend_score")
            raw = months.join(tt, ["account_id", "month_start"], "left").select(
                "account_id",
                "month_start",
                F.coalesce("raw_trend_score", F.lit(cfg.default_trend)).alias("raw_trend_score"),
            )
            keys = ["account_id", "month_start"]

        joined = raw.join(flags, "account_id", "left").withColumn(
            "anomaly_flag", F.coalesce("flag", F.lit(False))
        )
        return joined.select(
            *keys,
            halve_if("anomaly_flag", "raw_trend_score", cfg).alias("trend_score"),
            "anomaly_flag",
        )

    # -- scoring -----------------------------------------------------------------
    @cached_property
    def stability_score(self) -> DataFrame:
        return scoring.stability_score(self.src["health_snapshots"], self.cfg)

    @cached_property
    def dimensions_with_arr(self) -> DataFrame:
        """Dimension scores carrying each account-month's ``current_arr`` from the base,
        so the ARR-weighted rollups need no second join with the contracts."""
        return scoring.dimension_scores(
            self.account_month_base, self.stability_score, self.trend_dimension, self.cfg, carry=("current_arr",)
        )

    @cached_property
    def dimension_scores(self) -> DataFrame:
        return self.dimensions_with_arr.drop("current_arr")

    @cached_property
    def scores_with_arr(self) -> DataFrame:
        """``account_health_monthly`` plus ``current_arr``, the input of the rollups
        (without it when the dimensions were replaced by a published table)."""
        dims = self.dimensions_with_arr
        keep = tuple(c for c in ("current_arr",) if c in dims.columns)
        return scoring.account_health_monthly(dims, self.src["accounts"], self.cfg, keep=keep)

    @cached_property
    def account_health_monthly(self) -> DataFrame:
        return self.scores_with_arr.drop("current_arr")

    @cached_property
    def rep_weighted_score(self) -> DataFrame:
        return scoring.rep_weighted_score(self.scores_with_arr, self.active_contracts, self.cfg)

    @cached_property
    def rep_health_monthly(self) -> DataFrame:
        return scoring.rep_health_monthly(
            self.scores_with_arr, self.active_contracts, self.src["csm_reps"], self.cfg
        )
