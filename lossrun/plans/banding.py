"""Rule-based labels of each claim: category, risk score and policy status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun.functions.claims import claim_category, net_claim, policy_status, risk_score, with_scores
from lossrun.plans.basic import CATEGORY_CASE_SQL, POLICY_STATUS_CASE_SQL
from lossrun.sources.tables import read_claims

RISK_CASE_SQL = """CAST(CASE WHEN claim_amount IS NULL OR recovery_amount IS NULL THEN 0.0
                 WHEN claim_amount - recovery_amount <= 0 THEN 0.0
                 WHEN claim_amount - recovery_amount < 500 THEN 1.0
                 WHEN claim_amount - recovery_amount < 1500 THEN 2.5
                 ELSE 5.0 END AS DOUBLE)"""

CLAIM_CATEGORY_SQL = f"SELECT claim_id, claim_amount, {CATEGORY_CASE_SQL} AS claim_category FROM claims"


def category(spark: SparkSession, root: str) -> DataFrame:
    """claim_id, claim_amount and claim_category (Unknown, Low, Medium, High)."""
    return read_claims(spark, root).select("claim_id", "claim_amount", claim_category().alias("claim_category"))


RISK_SCORE_SQL = f"SELECT claim_id, claim_amount, recovery_amount, {RISK_CASE_SQL} AS risk_score FROM claims"


def risk(spark: SparkSession, root: str) -> DataFrame:
    """claim_id, both amounts and risk_score (0.0, 1.0, 2.5 or 5.0)."""
    return read_claims(spark, root).select("claim_id", "claim_amount", "recovery_amount", risk_score().alias("risk_score"))


POLICY_STATUS_SQL = f"""
SELECT claim_id, claim_amount, recovery_amount, claim_amount - recovery_amount AS net_claim,
       {POLICY_STATUS_CASE_SQL} AS policy_status
FROM claims
"""


def status(spark: SparkSession, root: str) -> DataFrame:
    """claim_id, both amounts, net_claim and policy_status (Pending, High/Medium/Low Risk)."""
    return read_claims(spark, root).select(
        "claim_id",
        "claim_amount",
        "recovery_amount",
        net_claim().alias("net_claim"),
        policy_status(net_claim()).alias("policy_status"),
    )


CLAIMS_SCORED_SQL = f"""
SELECT *, claim_amount - recovery_amount AS net_claim,
       {CATEGORY_CASE_SQL} AS claim_category,
       {RISK_CASE_SQL} AS risk_score,
       {POLICY_STATUS_CASE_SQL} AS policy_status
FROM claims
"""


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Every claims column plus net_claim and the three labels."""
    return with_scores(read_claims(spark, root))
