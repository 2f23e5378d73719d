"""Per-policy-type window measures of claimed amounts.

Order within a type: claim_amount descending with NULLs last, then claim_id.
Ranks are reported as INT, and so are positions beside other measures; past
2^31 - 1 claim rows of one type that cast fails rather than wraps.
Ordered measures come from :func:`ordered_metrics`, which spreads a type over
ranges of its rows; order-free ones (totals, means) come from an aggregate joined
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun import presets
from lossrun.operators.windows import ordered_metrics, top_k_per_partition, with_partition_totals
from lossrun.sources.tables import read_claims

KEY, AMOUNT, TIE = "policy_type", "claim_amount", "claim_id"
_ORDER_SQL = "PARTITION BY policy_type ORDER BY claim_amount DESC NULLS LAST, claim_id"
_PEER_SQL = "PARTITION BY policy_type ORDER BY claim_amount DESC NULLS LAST"


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    claims = read_claims(spark, root).select(TIE, KEY, AMOUNT)
    return ordered_metrics(claims, KEY, AMOUNT, TIE)


ROW_NUMBER_SQL = f"""
SELECT claim_id, policy_type, claim_amount, ROW_NUMBER() OVER ({_ORDER_SQL}) AS row_num
FROM claims
"""


def row_number(spark: SparkSession, root: str) -> DataFrame:
    """Position 1..n of each claim within its type, largest claim first."""
    return _metrics(spark, root).select(TIE, KEY, AMOUNT, "row_num")


RANK_SQL = f"""
SELECT claim_id, policy_type, claim_amount, CAST(RANK() OVER ({_PEER_SQL}) AS INTEGER) AS rank FROM claims
"""


def rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank by amount within the type; ties share a rank and leave gaps."""
    return _metrics(spark, root).select(TIE, KEY, AMOUNT, F.col("rank").cast("int"))


DENSE_RANK_SQL = f"""
SELECT claim_id, policy_type, claim_amount, CAST(DENSE_RANK() OVER ({_PEER_SQL}) AS INTEGER) AS dense_rank
FROM claims
"""


def dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank by amount within the type; ties share a rank without gaps."""
    return _metrics(spark, root).select(TIE, KEY, AMOUNT, F.col("dense_rank").cast("int"))


LAG_SQL = f"""
SELECT claim_id, policy_type, claim_amount, LAG(claim_amount) OVER ({_ORDER_SQL}) AS previous_claim FROM claims
"""


def lag(spark: SparkSession, root: str) -> DataFrame:
    """The claimed amount of the preceding claim of the same type."""
    return _metrics(spark, root).select(TIE, KEY, AMOUNT, F.col("previous_value").alias("previous_claim"))


LEAD_SQL = f"""
SELECT claim_id, policy_type, claim_amount, LEAD(claim_amount) OVER ({_ORDER_SQL}) AS next_claim FROM claims
"""


def lead(spark: SparkSession, root: str) -> DataFrame:
    """The claimed amount of the next claim of the same type."""
    return _metrics(spark, root).select(TIE, KEY, AMOUNT, F.col("next_value").alias("next_claim"))


RUNNING_SUM_SQL = f"""
SELECT claim_id, policy_type, claim_amount,
       SUM(claim_amount) OVER ({_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM claims
"""


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """True running total of claimed amounts within the type, largest first, by rows."""
    return _metrics(spark, root).select(TIE, KEY, AMOUNT, "running_sum")


PARTITION_SUM_SQL = """
SELECT claim_id, policy_type, claim_amount, SUM(claim_amount) OVER (PARTITION BY policy_type) AS running_sum
FROM claims
"""


def partition_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each claim with its type's total claimed amount (kept under the name running_sum)."""
    claims = read_claims(spark, root).select(TIE, KEY, AMOUNT)
    return with_partition_totals(claims, KEY, AMOUNT).select(
        TIE, KEY, AMOUNT, F.col("partition_sum").alias("running_sum")
    )


AVG_SQL = """
SELECT claim_id, policy_type, claim_amount, AVG(claim_amount) OVER (PARTITION BY policy_type) AS avg_claim
FROM claims
"""


def average(spark: SparkSession, root: str) -> DataFrame:
    """Each claim with the mean claimed amount of its type (NULL type: mean of NULL-type rows)."""
    claims = read_claims(spark, root).select(TIE, KEY, AMOUNT)
    return with_partition_totals(claims, KEY, AMOUNT).select(TIE, KEY, AMOUNT, F.col("partition_avg").alias("avg_claim"))


DIFF_FROM_AVG_SQL = """
SELECT claim_id, policy_type, claim_amount, avg_claim, claim_amount - avg_claim AS diff_from_avg
FROM (SELECT *, AVG(claim_amount) OVER (PARTITION BY policy_type) AS avg_claim FROM claims) a
"""


def diff_from_average(spark: SparkSession, root: str) -> DataFrame:
    """Each claim's distance from its type's mean claimed amount."""
    claims = read_claims(spark, root).select(TIE, KEY, AMOUNT)
    avg = F.col("partition_avg")
    return with_partition_totals(claims, KEY, AMOUNT).select(
        TIE, KEY, AMOUNT, avg.alias("avg_claim"), (F.col(AMOUNT) - avg).alias("diff_from_avg")
    )


COMBINED_SQL = f"""
SELECT claim_id, policy_type, claim_amount,
       CAST(ROW_NUMBER() OVER ({_ORDER_SQL}) AS INTEGER) AS row_num,
       CAST(RANK() OVER ({_PEER_SQL}) AS INTEGER) AS rank,
       LAG(claim_amount) OVER ({_ORDER_SQL}) AS previous_claim
FROM claims
"""


def combined(spark: SparkSession, root: str) -> DataFrame:
    """Row number, rank and previous amount in one result."""
    return _metrics(spark, root).select(
        TIE,
        KEY,
        AMOUNT,
        F.col("row_num").cast("int"),
        F.col("rank").cast("int"),
        F.col("previous_value").alias("previous_claim"),
    )


WINDOW_METRICS_SQL = f"""
SELECT claim_id, policy_type, claim_amount,
       CAST(ROW_NUMBER() OVER ({_ORDER_SQL}) AS INTEGER) AS row_num,
       CAST(RANK() OVER ({_PEER_SQL}) AS INTEGER) AS rank,
       CAST(DENSE_RANK() OVER ({_PEER_SQL}) AS INTEGER) AS dense_rank,
       LAG(claim_amount) OVER ({_ORDER_SQL}) AS previous_claim,
       LEAD(claim_amount) OVER ({_ORDER_SQL}) AS next_claim,
       SUM(claim_amount) OVER (PARTITION BY policy_type) AS partition_sum,
       SUM(claim_amount) OVER ({_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum,
       AVG(claim_amount) OVER (PARTITION BY policy_type) AS avg_claim,
       claim_amount - AVG(claim_amount) OVER (PARTITION BY policy_type) AS diff_from_avg
FROM claims
"""


def window_metrics_of(claims: DataFrame) -> DataFrame:
    """All per-type window measures of a claims frame."""
    m = ordered_metrics(claims.select(TIE, KEY, AMOUNT), KEY, AMOUNT, TIE)
    avg = F.when(F.col("partition_count") > 0, F.col("partition_sum") / F.col("partition_count"))
    return m.select(
        TIE,
        KEY,
        AMOUNT,
        F.col("row_num").cast("int"),
        F.col("rank").cast("int"),
        F.col("dense_rank").cast("int"),
        F.col("previous_value").alias("previous_claim"),
        F.col("next_value").alias("next_claim"),
        "partition_sum",
        "running_sum",
        avg.alias("avg_claim"),
        (F.col(AMOUNT) - avg).alias("diff_from_avg"),
    )


def window_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Position, ranks, neighbours, totals and distance from the mean for every claim."""
    return window_metrics_of(read_claims(spark, root))


TOP_CLAIMS_SQL = f"""
SELECT policy_type, CAST(ROW_NUMBER() OVER ({_ORDER_SQL}) AS INTEGER) AS row_num, claim_id, policy_id,
       customer_name, claim_amount, recovery_amount, claim_status
FROM claims
QUALIFY ROW_NUMBER() OVER ({_ORDER_SQL}) <= 5
"""


def top_claims(spark: SparkSession, root: str, k: int = presets.TOP_CLAIMS_PER_TYPE) -> DataFrame:
    """The ``k`` largest claims of each policy type."""
    claims = read_claims(spark, root)
    return top_k_per_partition(claims, KEY, AMOUNT, TIE, k).select(
        KEY,
        F.col("row_num").cast("int"),
        TIE,
        "policy_id",
        "customer_name",
        AMOUNT,
        "recovery_amount",
        "claim_status",
    )
