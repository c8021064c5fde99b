"""Monthly consumption kept current while usage logs arrive as a stream.

The stream keeps one state row per ``(account_id, month_start)`` of the period with
the exact credit sum and a 31-bit mask of the days seen (``bit_or`` of
``1 << (day - 1)``); active days are the mask's bit count. Both aggregates are
mergeable, so Spark's streaming aggregation holds them in its state store, partially
aggregated before the shuffle, and a hot account costs one state row per month.

No watermark is set: a row arriving weeks after its usage day still updates the
month of its date, and the state stays bounded by accounts x months of the period.

Each micro-batch's updated rows are written by ``foreachBatch`` to
``<output>/updates/batch_id=<n>`` with overwrite, so a batch replayed after a restart
rewrites the same folder; the checkpoint holds offsets and state. The current table is
the latest update per key (:func:`current_monthly_consumption`). Account ids are
checked against ``accounts`` on the small per-batch updates, not on the raw stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT, HealthConfig
from ..functions import day_bit, in_period, month_start

AMOUNT = "decimal(18,2)"


def monthly_consumption_updates(usage: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Streaming (or batch) aggregation of in-period usage per account-month."""
    return (
        usage.where(F.col("account_id").isNotNull() & in_period("date", cfg))
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            F.sum("compute_credits_consumed").cast(AMOUNT).alias("credits"),
            F.bit_or(day_bit("date")).alias("day_mask"),
        )
    )


def _writer(accounts: DataFrame, output: str):
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.join(known, "account_id", "left_semi")
            .write.mode("overwrite")
            .parquet(os.path.join(output, "updates", f"batch_id={batch_id}"))
        )

    return write


def start_monthly_consumption(
    usage_stream: DataFrame,
    accounts: DataFrame,
    output: str,
    checkpoint: str,
    cfg: HealthConfig = DEFAULT,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``trigger`` is passed to ``writeStream.trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``)."""
    w = (
        monthly_consumption_updates(usage_stream, cfg)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(accounts, output))
    )
    if query_name:
        w = w.queryName(query_name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def current_monthly_consumption(spark: SparkSession, output: str) -> DataFrame:
    """The current monthly consumption: per key, the update of the latest batch."""
    updates = spark.read.parquet(os.path.join(output, "updates"))
    latest = updates.groupBy("account_id", "month_start").agg(
        F.max_by(F.struct("credits", "day_mask"), "batch_id").alias("r")
    )
    return latest.select(
        "account_id",
        "month_start",
        F.col("r.credits").cast(AMOUNT).alias("actual_credits_consumed"),
        F.bit_count("r.day_mask").cast("long").alias("active_days"),
    )
