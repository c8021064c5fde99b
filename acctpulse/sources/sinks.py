"""Sinks: published tables, headed CSV exports and JSON reports.

Every sink replaces its earlier output in full (``mode("overwrite")``), so a rerun,
also after a stop part-way, never leaves rows of two runs side by side. Files are
written by the executors; nothing passes through the Spark driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def warehouse_folder(spark: SparkSession) -> str:
    """A new folder for published tables in the session's warehouse, which all machines share."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/acctpulse/{uuid.uuid4().hex}"


def publish_table(
    df: DataFrame,
    name: str,
    *,
    path: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Create or fully replace a table.

    With ``path`` the table is written as Parquet files at that location (and can be
    read back with ``spark.read.parquet``); otherwise it becomes a managed catalog
    table ``name`` in the session's warehouse. Returns the table name or path.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer.save(path)
        return path
    writer.saveAsTable(name)
    return name


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` in the session's catalog stand for the Parquet table at ``path``.

    It becomes a view: replaced in one step and owning no files, so until a run has written
    its new table the name reads the earlier one. A real table of that name is an error.
    """
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def publish_named(df: DataFrame, name: str) -> DataFrame:
    """Write a new version of the table ``name`` to the warehouse and return it as stored.

    Each version has its own folder, and the name moves to it once it is complete. So readers
    never see a half-written table, and a run that stops leaves the earlier version in place.
    """
    spark = df.sparkSession
    path = f"{warehouse_folder(spark)}/{name}"
    publish_table(df, name, path=path)
    name_table(spark, name, path)
    return spark.table(name)


def export_csv(df: DataFrame, path: str) -> str:
    """Write a headed CSV copy, replacing any earlier export at ``path``. Blanks around
    values are kept, since ids that differ only in them are different ids."""
    writer = df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def export_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines, replacing any earlier export at ``path``."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)
    return path


def source_row_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source: ``table_name`` (lower case) and ``row_count`` of all its rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), F.col("row_count").cast("long")
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
