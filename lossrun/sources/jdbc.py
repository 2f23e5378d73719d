"""Parallel scan of a relational table over JDBC.

The caller supplies the URL, the table and every connection option
(driver class, credentials, encryption and trust settings); nothing about
trust or authentication is built in.  With a numeric partition column and
bounds, Spark issues ``num_partitions`` range queries in parallel.  Bounds
only set the stride: rows outside them, and rows with a NULL partition
value, are still read by the first and last ranges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_options(
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """The reader options for a whole-table scan, partitioned when a column is given."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    opts.update({k: str(v) for k, v in (options or {}).items()})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("A partition column needs lower_bound, upper_bound and num_partitions")
        opts.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(num_partitions),
            }
        )
    return opts


def scan_table(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None, **partitioning) -> DataFrame:
    """Every row of ``table``, unchanged, with the source's column names and types."""
    return spark.read.format("jdbc").options(**scan_options(url, table, options, **partitioning)).load()
