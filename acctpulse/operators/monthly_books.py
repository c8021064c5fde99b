"""Monthly views of support tickets and of product usage, with a row for every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, HealthConfig
from ..functions import in_period, month_start, safe_ratio
from .extensions import ticket_points, ticket_score
from .staging import AMOUNT


def _months(cfg: HealthConfig):
    return F.sequence(F.lit(cfg.first_month), F.lit(cfg.last_month), F.expr("interval 1 month"))


def ticket_backlog(tickets: DataFrame, dates: DataFrame, baseline: float, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Open, opened and closed tickets of each account in every month, with the stability
    score of the tickets open at the month's end.

    Tickets without account or opening day, or closed before they were opened, are left out.
    Each ticket is counted for the months of the period within its task, so an account with
    very many tickets reaches the shuffle as one row a month and task.
    """
    valid = "account_id is not null and opened_on is not null and (closed_on is null or closed_on >= opened_on)"
    known = tickets.select("ticket_id", "account_id", "priority").join(dates, "ticket_id").where(valid)
    each = known.select("account_id", "priority", "opened_on", "closed_on", F.explode(_months(cfg)).alias("month"))
    end = F.last_day("month")
    each = each.withColumn("open", (F.col("opened_on") <= end) & (F.col("closed_on").isNull() | (F.col("closed_on") > end)))
    sums = each.groupBy("account_id", "month").agg(
        F.count_if("open").alias("open_tickets"),
        F.count_if(month_start("opened_on") == F.col("month")).alias("tickets_opened"),
        F.count_if(month_start("closed_on") == F.col("month")).alias("tickets_closed"),
        F.coalesce(F.sum(F.when(F.col("open"), ticket_points("priority"))), F.lit(0)).cast("long").alias("weighted_tickets"),
        F.min(F.when(F.col("open"), F.col("opened_on"))).alias("_oldest"),
    )
    oldest = F.datediff(F.last_day("month"), "_oldest").cast("long")
    return sums.withColumns({"stability_score": ticket_score("weighted_tickets", baseline), "oldest_open_days": oldest}).drop("_oldest")


def product_consumption(credits: DataFrame, entitlements: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Events and credits per account, month and product, for all that were bought or used.

    Events are counted once by event_id. Their totals are joined with the months of all
    purchases; an event without a product matches no purchase and keeps a row of its own.
    """
    key = ["account_id", "month", "product_id"]
    events = credits.where(F.col("account_id").isNotNull() & in_period("date", cfg)).dropDuplicates(["event_id"])
    used = events.groupBy("account_id", month_start("date").alias("month"), "product_id").agg(
        F.count("*").alias("events"), F.sum("credits").alias("credits")
    )
    bought = entitlements.where("account_id is not null and product_id is not null").select("account_id", "product_id").distinct()
    bought = bought.select("account_id", F.explode(_months(cfg)).alias("month"), "product_id", F.lit(True).alias("entitled"))
    rows = bought.join(used, key, "full").select(
        *key,
        F.coalesce("entitled", F.lit(False)).alias("entitled"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("credits", F.lit(0)).cast(AMOUNT).alias("credits"),
    )
    total = F.sum("credits").over(Window.partitionBy("account_id", "month"))
    return rows.withColumn("credit_share", safe_ratio("credits", total))
