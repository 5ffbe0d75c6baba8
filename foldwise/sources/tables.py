"""Loading the raw tables a job receives."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_on(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse exact repeated rows.

    The tables promise that rows equal in ``keys`` are full copies, so one row per
    key is an exact de-duplication; ``dropDuplicates`` on the key avoids hashing
    every column.
    """
    return df.dropDuplicates(keys)


def readable_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rows with parsable steps, each episode id once (copies are identical)."""
    eps = load(spark, data_dir, "episodes")
    return eps.where(F.col("steps").isNotNull()).dropDuplicates(["episode_id"])
