"""Cross-tabs: one row per group, one column per value of a pivot column.

Pivot columns are the distinct values of the pivot column, sorted in binary
string order with NULL last (its column is named ``null``), or an explicit
list.  Empty cells are 0; the row key is never zero-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun import presets
from lossrun.functions.claims import net_claim

# Largest number of distinct values a pivot may turn into columns.
MAX_PIVOT_VALUES = 10_000


def pivot_values(df: DataFrame, column: str) -> list:
    """Distinct values of ``column``, sorted with NULL last; fails beyond MAX_PIVOT_VALUES."""
    rows = (
        df.select(column)
        .distinct()
        .orderBy(F.col(column).asc_nulls_last())
        .limit(MAX_PIVOT_VALUES + 1)
        .collect()
    )
    if len(rows) > MAX_PIVOT_VALUES:
        raise ValueError(f"Pivot column {column!r} has more than {MAX_PIVOT_VALUES} distinct values")
    return [r[0] for r in rows]


def _cells(df: DataFrame, row: str, column: str, values: Sequence, amount: Column) -> DataFrame:
    """One conditional sum per value, named by the value exactly.

    The sums are named last and by position, so values that differ only in
    case, and the text "null" beside NULL, stay apart.
    """
    sums = [F.coalesce(F.sum(F.when(F.col(column).eqNullSafe(F.lit(v)), amount)), F.lit(0.0)).alias(f"_cell{i}") for i, v in enumerate(values)]
    return df.groupBy(row).agg(*sums or [F.lit(0).alias("_none")]).drop("_none").toDF(row, *["null" if v is None else str(v) for v in values])


def sum_pivot(df: DataFrame, row: str, column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Sum of ``value`` by ``row`` and each value of ``column``; empty cells are 0."""
    return _cells(df, row, column, list(values) if values is not None else pivot_values(df, column), F.col(value).cast("double"))


def status_pivot(statuses: DataFrame, key: str = presets.STATUS_JOIN_KEY, values: Sequence | None = None) -> DataFrame:
    """Reported amounts of the conformed status table: policy_type rows, one column per status."""
    return sum_pivot(statuses, "policy_type", key, "amount", values)


def claims_status_pivot(claims: DataFrame, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> DataFrame:
    """Net claim per policy type under each allowed status (exact match); other statuses enter no cell.

    Every policy type present in claims gets a row.
    """
    return _cells(claims, "policy_type", "claim_status", list(allowed), net_claim())
