"""Grouped summaries of claims.

All of these are two-phase hash aggregates: each task pre-aggregates its rows
before the shuffle, so a hot key (a fleet policy, a dominant line of business)
costs one partial row per task, not one shuffled row per claim.  Grouping is
on exact values: case, blanks and Unicode form make groups distinct, and
NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.functions.claims import claim_category, net_claim, policy_status
from lossrun.operators.common import bounded_broadcast
from lossrun.operators.joins import lookup_join


def net_by_type(claims: DataFrame, key: str = "policy_type") -> DataFrame:
    """Total net claim per policy type: key, total_net_claim."""
    return claims.groupBy(key).agg(F.sum(net_claim()).alias("total_net_claim"))


# The job's SQL summary, over the claims rows registered as {claims}.
SUMMARY_BY_TYPE_SPARK_SQL = """
SELECT policy_type,
       SUM(claim_amount - recovery_amount) AS total_net_claim,
       COUNT(*) AS total_policies
FROM {claims}
GROUP BY policy_type
"""


def sql_summary_by_type(spark: SparkSession, claims: DataFrame) -> DataFrame:
    """Total net claim and claim rows per policy type, written in SQL.

    ``total_policies`` counts rows, not distinct policies: repeated rows and
    rows with a NULL policy_id count.
    """
    out = spark.sql(SUMMARY_BY_TYPE_SPARK_SQL, claims=claims)
    return out.select("policy_type", F.col("total_net_claim").cast("double"), F.col("total_policies").cast("bigint"))


def total_premium(claims: DataFrame) -> DataFrame:
    """One row: the sum of non-NULL premiums (NULL only when none is non-NULL)."""
    return claims.agg(F.sum(F.col("premium").cast("double")).alias("total_premium"))


def type_summary(claims: DataFrame, key: str = "policy_type") -> DataFrame:
    """Claim rows, distinct policies, money totals and mean claim per policy type."""
    return claims.groupBy(key).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("policy_id").alias("distinct_policies"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.sum("recovery_amount").alias("total_recovery"),
        F.sum(net_claim()).alias("total_net_claim"),
        F.avg("claim_amount").alias("avg_claim"),
        F.sum("premium").alias("total_premium"),
    )


def band_mix_by_type(claims: DataFrame, key: str = "policy_type") -> DataFrame:
    """Claim rows per (policy type, claim category, policy status) combination present."""
    return (
        claims.select(
            key,
            claim_category().alias("claim_category"),
            policy_status(net_claim()).alias("policy_status"),
        )
        .groupBy(key, "claim_category", "policy_status")
        .agg(F.count(F.lit(1)).alias("claim_rows"))
    )


def handler_workload(claims: DataFrame, handlers: DataFrame, key: str = "policy_type") -> DataFrame:
    """Per handler row: claim rows and total net claim of the policy type it handles.

    Claims are aggregated per type first, so the join sees one row per type.
    Two handlers of a type each get the type's full totals; a handler whose
    type has no claims (or is NULL) gets 0 rows and a NULL total.
    """
    per_type = claims.groupBy(key).agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum(net_claim()).alias("total_net_claim")
    )
    joined = handlers.join(bounded_broadcast(per_type), on=key, how="left")
    return joined.select(
        key,
        "handler_name",
        F.coalesce(F.col("claim_rows"), F.lit(0)).cast("bigint").alias("claim_rows"),
        F.col("total_net_claim").cast("double"),
    )


def unrated_claims(claims: DataFrame, rates: DataFrame, key: str = "policy_type") -> DataFrame:
    """Claims whose policy type has no rate row (NULL and misspelled types included)."""
    return lookup_join(claims, rates.select(key), key, "left_anti").select("claim_id", key, "claim_amount")


def policy_concentration(claims: DataFrame, k: int = 10, key: str = "policy_id") -> DataFrame:
    """The ``k`` policies with the most claim rows and their share of all rows.

    Ties go to the smaller policy id, NULL last.  Counting is a two-phase
    aggregate and the ranking a top-k, so a fleet policy never lands whole
    in one task.
    """
    per_policy = claims.groupBy(key).agg(F.count(F.lit(1)).alias("claim_rows"))
    total = claims.agg(F.count(F.lit(1))).scalar()
    order = [F.col("claim_rows").desc(), F.col(key).asc_nulls_last()]
    top = per_policy.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        F.col("claim_rows").cast("bigint"),
        (F.col("claim_rows") / total).alias("share"),
    )
