"""Totals and lookups for keys that may hold any share of all rows.

Each key is dealt over as many parts as there are shuffle partitions, by a column that must
tell its rows apart and stay the same when the rows are read again. So no task gets a large
group whole. Keys are never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dealt(rows: DataFrame, apart: Column) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_part", F.pmod(F.xxhash64(apart), F.lit(parts)))


def look_up(rows: DataFrame, keys: list[str], apart: Column, table: DataFrame) -> DataFrame:
    """All rows, with the columns of ``table`` where it has their key. ``table`` has each key
    at most once."""
    dealt = _dealt(rows, apart)
    known = dealt.select(*keys, "_part").distinct().join(table, keys)
    return dealt.join(known, [*keys, "_part"], "left").drop("_part")


def with_totals(
    rows: DataFrame, keys: list[str], apart: Column, first: list[Column], merged: list[Column], least: int = 1
) -> DataFrame:
    """Each row of a group of at least ``least`` rows, with the totals of its group.

    ``first`` aggregates parts of a group and ``merged`` the results of ``first``; the
    columns of ``merged`` are added.
    """
    dealt = _dealt(rows, apart)
    pieces = dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_rows"), *first)
    totals = pieces.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), *merged).where(F.col("_rows") >= least).drop("_rows")
    return dealt.join(pieces.select(*keys, "_part").join(totals, keys), [*keys, "_part"]).drop("_part")
