"""Native Spark expressions for the claim measures and banding rules.

Each ladder is a single ``CASE WHEN`` chain evaluated inside whole-stage
codegen; no Python runs per row.  Only :func:`composed`, which Spark has no
function for, runs in Python over column batches.  NaN handling follows plain float
comparison semantics, where NaN fails every comparison: Spark instead orders
NaN above all numbers, so the ladders that test ``>`` guard NaN explicitly.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lossrun import presets


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_claim(claim: str | Column = "claim_amount", recovery: str | Column = "recovery_amount") -> Column:
    """Claimed amount less recovered amount as DOUBLE; NULL when either side is NULL."""
    return _col(claim).cast("double") - _col(recovery).cast("double")


def with_net_claim(df: DataFrame, claim: str = "claim_amount", recovery: str = "recovery_amount") -> DataFrame:
    """Append (or replace) ``net_claim``, always computed from the two amounts."""
    return df.withColumn("net_claim", net_claim(claim, recovery))


def claim_category(amount: str | Column = "claim_amount") -> Column:
    """Unknown for NULL, Low below 500, Medium below 2000, otherwise High (NaN is High)."""
    a = _col(amount).cast("double")
    return (
        F.when(a.isNull(), F.lit(presets.CATEGORY_UNKNOWN))
        .when(F.isnan(a), F.lit("High"))
        .when(a < presets.CATEGORY_LOW_BELOW, F.lit("Low"))
        .when(a < presets.CATEGORY_MEDIUM_BELOW, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def risk_score(claim: str | Column = "claim_amount", recovery: str | Column = "recovery_amount") -> Column:
    """0.0 when an amount is NULL; on the difference d: <= 0 -> 0.0, < 500 -> 1.0, < 1500 -> 2.5, else 5.0."""
    c = _col(claim).cast("double")
    r = _col(recovery).cast("double")
    d = c - r
    return (
        F.when(c.isNull() | r.isNull(), F.lit(presets.RISK_NONE))
        .when(F.isnan(d), F.lit(presets.RISK_HIGH))
        .when(d <= 0, F.lit(presets.RISK_NONE))
        .when(d < presets.RISK_LOW_BELOW, F.lit(presets.RISK_LOW))
        .when(d < presets.RISK_MEDIUM_BELOW, F.lit(presets.RISK_MEDIUM))
        .otherwise(F.lit(presets.RISK_HIGH))
        .cast("double")
    )


def policy_status(net: str | Column = "net_claim") -> Column:
    """Pending for NULL, High Risk above 3000, Medium Risk above 1000, otherwise Low Risk (NaN is Low Risk)."""
    n = _col(net).cast("double")
    return (
        F.when(n.isNull(), F.lit(presets.STATUS_PENDING))
        .when(F.isnan(n), F.lit("Low Risk"))
        .when(n > presets.STATUS_HIGH_ABOVE, F.lit("High Risk"))
        .when(n > presets.STATUS_MEDIUM_ABOVE, F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Append net_claim and the three labels: claim_category, risk_score, policy_status."""
    return df.select(
        *[F.col(c) for c in df.columns if c not in ("net_claim", "claim_category", "risk_score", "policy_status")],
        net_claim().alias("net_claim"),
        claim_category().alias("claim_category"),
        risk_score().alias("risk_score"),
        policy_status(net_claim()).alias("policy_status"),
    )


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text in Unicode's composed form (NFC)."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def single_spaced(text: str | Column) -> Column:
    """Text without outer spaces and with single inner ones; other white space stays."""
    return F.regexp_replace(F.trim(_col(text)), " +", " ")


def utc_date(column: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / 86_400_000_000).cast("int"))
