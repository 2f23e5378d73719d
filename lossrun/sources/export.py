"""Parquet exports of the enriched claims and the status pivot.

Each export replaces its target folder (``overwrite`` mode), so rerunning a
stopped or failed export leaves exactly one copy.  Files are written in
parallel; a single file is produced only on request, because funnelling a
large result through one task defeats the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

JOINED_DIR = "joined"
PIVOT_DIR = "pivot"


def export_path(root: str, name: str) -> str:
    """Folder of export ``name`` under the output root."""
    return f"{root.rstrip('/')}/{name}"


def write_parquet(df: DataFrame, path: str, single_file: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing what the folder held.

    ``partition_by`` lays the files out in one folder per value of those
    columns, so later reads that filter on them skip whole folders.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_enriched(
    spark: SparkSession, enriched: DataFrame, root: str, single_file: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write enriched claims to ROOT/joined and return the rows read back, columns in their original order."""
    path = export_path(root, JOINED_DIR)
    write_parquet(enriched, path, single_file, partition_by)
    return spark.read.schema(enriched.schema).parquet(path).select(*enriched.columns)


def export_pivot(spark: SparkSession, pivot: DataFrame | None, root: str, single_file: bool = False) -> DataFrame | None:
    """Write the status pivot to ROOT/pivot and return it read back; nothing is written without a pivot."""
    if pivot is None:
        return None
    path = export_path(root, PIVOT_DIR)
    write_parquet(pivot, path, single_file)
    return spark.read.schema(pivot.schema).parquet(path)
