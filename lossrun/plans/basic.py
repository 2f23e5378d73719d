"""Net claims, grouped totals, pivots and the preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from lossrun import presets
from lossrun.functions.claims import net_claim
from lossrun.operators import aggregates, pivot
from lossrun.operators.conform import conform_handlers, conform_rates, conform_status
from lossrun.operators.joins import first_rows
from lossrun.sources.tables import HANDLERS, RATES, STATUSES, read_claims, read_lookup

NET_CLAIM_SQL = """
SELECT claim_id, claim_amount, recovery_amount, claim_amount - recovery_amount AS net_claim
FROM claims
"""


def net_claims(spark: SparkSession, root: str) -> DataFrame:
    """Each claim's net amount, claimed less recovered, NULL when either is NULL."""
    return read_claims(spark, root).select("claim_id", "claim_amount", "recovery_amount", net_claim().alias("net_claim"))


NET_BY_TYPE_SQL = """
SELECT policy_type, SUM(claim_amount - recovery_amount) AS total_net_claim
FROM claims
GROUP BY policy_type
"""


def net_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Total net claim per exact policy type, NULL type one group."""
    return aggregates.net_by_type(read_claims(spark, root))


SUMMARY_BY_TYPE_SQL = """
SELECT policy_type, SUM(claim_amount - recovery_amount) AS total_net_claim, COUNT(*) AS total_policies
FROM claims
GROUP BY policy_type
"""


def summary_by_type_sql(spark: SparkSession, root: str) -> DataFrame:
    """Total net claim and claim rows per policy type, through Spark SQL."""
    return aggregates.sql_summary_by_type(spark, read_claims(spark, root))


TOTAL_PREMIUM_SQL = "SELECT SUM(premium) AS total_premium FROM claims"


def total_premium(spark: SparkSession, root: str) -> DataFrame:
    """Sum of non-NULL premiums over all claim rows."""
    return aggregates.total_premium(read_claims(spark, root))


TYPE_SUMMARY_SQL = """
SELECT policy_type,
       COUNT(*) AS claim_rows,
       COUNT(DISTINCT policy_id) AS distinct_policies,
       SUM(claim_amount) AS total_claim_amount,
       SUM(recovery_amount) AS total_recovery,
       SUM(claim_amount - recovery_amount) AS total_net_claim,
       AVG(claim_amount) AS avg_claim,
       SUM(premium) AS total_premium
FROM claims
GROUP BY policy_type
"""


def type_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per policy type: rows, policies, money totals, mean claim."""
    return aggregates.type_summary(read_claims(spark, root))


CATEGORY_CASE_SQL = """CASE WHEN claim_amount IS NULL THEN 'Unknown'
            WHEN claim_amount < 500 THEN 'Low'
            WHEN claim_amount < 2000 THEN 'Medium'
            ELSE 'High' END"""
POLICY_STATUS_CASE_SQL = """CASE WHEN claim_amount - recovery_amount IS NULL THEN 'Pending'
            WHEN claim_amount - recovery_amount > 3000 THEN 'High Risk'
            WHEN claim_amount - recovery_amount > 1000 THEN 'Medium Risk'
            ELSE 'Low Risk' END"""

BAND_MIX_BY_TYPE_SQL = f"""
SELECT policy_type, claim_category, policy_status, COUNT(*) AS claim_rows
FROM (SELECT policy_type,
             {CATEGORY_CASE_SQL} AS claim_category,
             {POLICY_STATUS_CASE_SQL} AS policy_status
      FROM claims) banded
GROUP BY policy_type, claim_category, policy_status
"""


def band_mix_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows per policy type, claim category and policy status band."""
    return aggregates.band_mix_by_type(read_claims(spark, root))


UNRATED_CLAIMS_SQL = """
SELECT c.claim_id, c.policy_type, c.claim_amount
FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM policy_rates r WHERE r.policy_type = c.policy_type)
"""


def unrated_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose exact policy type has no rate row, NULL types included."""
    rates = conform_rates(read_lookup(spark, root, RATES))
    return aggregates.unrated_claims(read_claims(spark, root), rates)


HANDLER_WORKLOAD_SQL = """
SELECT h.policy_type, h.handler AS handler_name,
       COALESCE(t.claim_rows, 0) AS claim_rows, t.total_net_claim
FROM claim_handlers h
LEFT JOIN (SELECT policy_type, COUNT(*) AS claim_rows,
                  SUM(claim_amount - recovery_amount) AS total_net_claim
           FROM claims GROUP BY policy_type) t
  ON h.policy_type = t.policy_type
"""


def handler_workload(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows and net claim falling to each handler through the type it handles."""
    handlers = conform_handlers(read_lookup(spark, root, HANDLERS))
    return aggregates.handler_workload(read_claims(spark, root), handlers)


STATUS_PIVOT_SQL = """
SELECT policy_type,
       COALESCE(SUM(amount) FILTER (WHERE status = 'Approved'), 0) AS "Approved",
       COALESCE(SUM(amount) FILTER (WHERE status = 'Closed'), 0) AS "Closed",
       COALESCE(SUM(amount) FILTER (WHERE status = 'Escalated'), 0) AS "Escalated",
       COALESCE(SUM(amount) FILTER (WHERE status = 'Pending'), 0) AS "Pending",
       COALESCE(SUM(amount) FILTER (WHERE status = 'Rejected'), 0) AS "Rejected",
       COALESCE(SUM(amount) FILTER (WHERE status IS NULL), 0) AS "null"
FROM claim_statuses
GROUP BY policy_type
"""


def status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The status table's reported amounts: policy types as rows, statuses as columns."""
    return pivot.status_pivot(conform_status(read_lookup(spark, root, STATUSES)))


CLAIMS_STATUS_PIVOT_SQL = """
SELECT policy_type,
       COALESCE(SUM(claim_amount - recovery_amount) FILTER (WHERE claim_status = 'Approved'), 0) AS "Approved",
       COALESCE(SUM(claim_amount - recovery_amount) FILTER (WHERE claim_status = 'Pending'), 0) AS "Pending",
       COALESCE(SUM(claim_amount - recovery_amount) FILTER (WHERE claim_status = 'Rejected'), 0) AS "Rejected"
FROM claims
GROUP BY policy_type
"""


def claims_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Claims' net amounts: policy types as rows, the allowed statuses as columns."""
    return pivot.claims_status_pivot(read_claims(spark, root), presets.ALLOWED_STATUSES)


PREVIEW_SQL = """
SELECT claim_id, policy_id, policy_type, claim_amount, recovery_amount, premium, claim_status,
       claim_amount - recovery_amount AS net_claim
FROM claims
ORDER BY claim_id
LIMIT 5
"""


def preview(spark: SparkSession, root: str, n: int = presets.PREVIEW_ROWS) -> DataFrame:
    """The ``n`` claims with the smallest claim_id, with their net claim."""
    return first_rows(read_claims(spark, root), n).select(
        "claim_id",
        "policy_id",
        "policy_type",
        "claim_amount",
        "recovery_amount",
        "premium",
        "claim_status",
        net_claim().alias("net_claim"),
    )




POLICY_CONCENTRATION_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY claim_rows DESC, policy_id ASC NULLS LAST) AS INTEGER) AS rank,
       policy_id, claim_rows, claim_rows / (SELECT COUNT(*) FROM claims) AS share
FROM (SELECT policy_id, COUNT(*) AS claim_rows FROM claims GROUP BY policy_id) p
QUALIFY rank <= 10
"""


def policy_concentration(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` policies with the most claim rows and their share of all claim rows."""
    return aggregates.policy_concentration(read_claims(spark, root), k)
