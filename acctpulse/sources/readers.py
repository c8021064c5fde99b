"""Readers for the raw sources.

Sources are read with their declared schema and never repaired: no row is dropped,
trimmed or deduplicated, because the quality checks must see bad input. A value that
does not fit its declared type fails the read instead of turning into NULL.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .schemas import SCHEMAS, SOURCE_NAMES


def _path(root: str, table: str, fmt: str) -> str:
    return os.path.join(root, f"{table}.{fmt}") if fmt in ("parquet", "csv") else os.path.join(root, table)


def read_source(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table stored under ``root`` as ``<table>.parquet`` or ``<table>.csv``."""
    if table not in SCHEMAS:
        raise KeyError(f"unknown source {table!r}")
    if fmt == "csv":
        return read_csv_source(spark, _path(root, table, "csv"), table)
    if fmt != "parquet":
        raise ValueError(f"unsupported format {fmt!r}")
    df = spark.read.schema(SCHEMAS[table]).parquet(_path(root, table, "parquet"))
    return df.select([F.col(f.name) for f in SCHEMAS[table].fields])


def read_csv_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of a source; malformed values raise (FAILFAST).

    Columns are found by their names in the header, whatever their order; columns that the
    source doesn't have are left out, and a missing one raises.
    """
    names = spark.read.option("header", True).csv(path).columns
    if missing := [f.name for f in SCHEMAS[table].fields if f.name not in names]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    declared = {f.name: f for f in SCHEMAS[table].fields}
    in_file = StructType([declared.get(n, StructField(n, StringType())) for n in names])
    return (
        spark.read.schema(in_file)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
        .csv(path)
        .select(*declared)
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a published catalog table."""
    return spark.table(name)


class Sources:
    """Lazily loaded raw sources under one folder; ``src["usage_logs"]`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_source(self.spark, self.root, table, self.fmt)
        return self._frames[table]

    def __contains__(self, table: str) -> bool:
        return table in SCHEMAS

    def override(self, table: str, df: DataFrame) -> "Sources":
        """Replace one source with a given DataFrame (for what-if runs and tests)."""
        self._frames[table] = df
        return self

    def frames(self, tables: Iterable[str] = SOURCE_NAMES) -> dict[str, DataFrame]:
        return {t: self[t] for t in tables}
