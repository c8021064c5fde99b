"""Streaming and incremental jobs: monthly consumption from a usage stream, and the
current usage table merged from deliveries."""

from .monthly import current_monthly_consumption, monthly_consumption_updates, start_monthly_consumption
from .upsert import UsageTable, latest_per_log_id, start_usage_upsert

__all__ = [
    "UsageTable",
    "current_monthly_consumption",
    "latest_per_log_id",
    "monthly_consumption_updates",
    "start_monthly_consumption",
    "start_usage_upsert",
]
