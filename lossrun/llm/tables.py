"""Reading corpus tables and cutting lineage with shared Parquet files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lossrun.session import work_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks and not the work before this point.
    """
    path = work_folder(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
