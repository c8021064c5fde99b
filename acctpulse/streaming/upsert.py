"""A current usage table with one row per ``log_id``, the latest arrival winning.

Deliveries are appended to one Parquet table, and the current rows are derived from it: per
``log_id`` the row with the greatest ``ingested_at``, on a tie the one merged first. So
replaying a delivery changes nothing, and a stream may repeat its last one after a stop.
Spark adds a delivery's files only once all are written.

The reduction is a ``groupBy(log_id)`` with ``max_by``, and ``log_id`` has no hot key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import SCHEMAS

USAGE_SCHEMA = SCHEMAS["usage_logs"]
COLUMNS = [f.name for f in USAGE_SCHEMA.fields]
DELIVERED = T.StructType([*USAGE_SCHEMA.fields, T.StructField("merged_at", T.TimestampType())])


def _latest(rows: DataFrame, first: Column) -> DataFrame:
    """One row per log_id, the latest arrival; of equal ones that with the greatest ``first``."""
    others = [c for c in COLUMNS if c != "log_id"]
    best = rows.groupBy("log_id").agg(F.max_by(F.struct(*others), F.struct("ingested_at", first)).alias("r"))
    return best.select("log_id", "r.*")


def latest_per_log_id(*parts: DataFrame) -> DataFrame:
    """Reduce usage tables to one row per log_id, the latest arrival; of rows that arrived
    at the same time, the one of the earliest table stays."""
    rows = None
    for place, part in enumerate(parts):
        part = part.select(*COLUMNS, F.lit(-place).alias("_rank"))
        rows = part if rows is None else rows.unionByName(part)
    return _latest(rows, F.col("_rank"))


class UsageTable:
    """The usage table under the folder ``root``, which only merges write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def merge(self, delivery: DataFrame) -> None:
        """Add one delivery, reduced to its latest row per ``log_id``."""
        latest_per_log_id(delivery).withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(self.root)

    def current(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(DELIVERED).parquet(self.root)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], USAGE_SCHEMA)
        return _latest(rows, -F.unix_micros("merged_at"))


def start_usage_upsert(
    deliveries: DataFrame, table: UsageTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge a stream of usage deliveries into ``table``, one merge per micro-batch."""
    w = (
        deliveries.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: table.merge(batch))
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
