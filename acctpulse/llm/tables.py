"""Reading source tables and keeping intermediate ones.

An intermediate table that several steps read, or that ends a long lineage, is written
as Parquet under the session's shared checkpoint folder and read back, so a lost
executor costs only the tasks it was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written to a new folder and read back."""
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
