"""Data-quality jobs: rule counts, violating rows, samples and per-type counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun import presets
from lossrun.operators import quality
from lossrun.sources.tables import read_claims

# Violation predicates of the row rules in DuckDB SQL, in report order (default status list).
RULE_PREDICATES_SQL = [
    ("null_policy_id", "policy_id IS NULL"),
    ("null_policy_type", "policy_type IS NULL"),
    ("null_claim_amount", "claim_amount IS NULL"),
    ("null_recovery_amount", "recovery_amount IS NULL"),
    ("null_claim_status", "claim_status IS NULL"),
    ("null_premium", "premium IS NULL"),
    ("negative_claim", "claim_amount < 0"),
    ("negative_recovery", "recovery_amount < 0"),
    ("invalid_premium", "premium <= 0"),
    ("recovery_exceeds_claim", "recovery_amount > claim_amount"),
    ("net_claim_mismatch", "ABS(reported_net_claim - (claim_amount - recovery_amount)) > 0.0001"),
    ("invalid_status", "claim_status NOT IN ('Approved', 'Pending', 'Rejected')"),
]
DUPLICATE_KEYS_CTE_SQL = (
    "dup AS (SELECT policy_id FROM claims WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING COUNT(*) > 1)"
)
ISSUE_COLUMNS_SQL = (
    "claim_id, policy_id, policy_type, claim_amount, recovery_amount, premium, claim_status, "
    "claim_amount - recovery_amount AS net_claim"
)


def _issue_sql(predicate: str) -> str:
    return f"SELECT {ISSUE_COLUMNS_SQL} FROM claims WHERE {predicate}"


QUALITY_REPORT_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, COUNT(*) FILTER (WHERE {pred}) AS violations FROM claims"
        for name, pred in RULE_PREDICATES_SQL
    )
    + "\nUNION ALL\nSELECT 'duplicate_policy_id' AS rule, COUNT(*) AS violations FROM "
    "(SELECT policy_id FROM claims GROUP BY policy_id HAVING COUNT(*) > 1) d"
)


def report(spark: SparkSession, root: str, allowed: str | None = None) -> DataFrame:
    """Thirteen rows (rule, violations), zeros included."""
    return quality.quality_report(read_claims(spark, root), quality.parse_allowed(allowed))


NULLS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, COUNT(*) FILTER (WHERE {pred}) AS violations FROM claims"
    for name, pred in RULE_PREDICATES_SQL[:6]
)


def nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each required column as (rule, violations)."""
    return quality.nulls_report(read_claims(spark, root))


DUPLICATE_KEYS_SQL = """
SELECT policy_id, COUNT(*) AS claim_rows FROM claims GROUP BY policy_id HAVING COUNT(*) > 1
"""


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Policy ids on more than one claim row, with their row counts."""
    return quality.duplicate_keys(read_claims(spark, root))


DUPLICATE_ROWS_SQL = f"WITH {DUPLICATE_KEYS_CTE_SQL} " + _issue_sql("policy_id IN (SELECT policy_id FROM dup)")


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every claim row whose non-NULL policy id occurs on more than one row."""
    return quality.duplicate_rows(read_claims(spark, root))


def _rule_job(rule: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return quality.issue_rows(read_claims(spark, root), quality.rule_predicate(rule))

    return job


NEGATIVE_CLAIM_SQL = _issue_sql("claim_amount < 0")
NEGATIVE_RECOVERY_SQL = _issue_sql("recovery_amount < 0")
INVALID_PREMIUM_SQL = _issue_sql("premium <= 0")
RECOVERY_EXCEEDS_SQL = _issue_sql("recovery_amount > claim_amount")
NET_MISMATCH_SQL = f"""
SELECT claim_id, policy_id, policy_type, claim_amount, recovery_amount, premium, claim_status,
       reported_net_claim, claim_amount - recovery_amount AS net_claim
FROM claims
WHERE ABS(reported_net_claim - (claim_amount - recovery_amount)) > {presets.NET_CLAIM_TOLERANCE}
"""
STATUS_DOMAIN_SQL = _issue_sql("claim_status NOT IN ('Approved', 'Pending', 'Rejected')")


def negative_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows with claim_amount < 0."""
    return _rule_job("negative_claim")(spark, root)


def negative_recoveries(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows with recovery_amount < 0."""
    return _rule_job("negative_recovery")(spark, root)


def invalid_premiums(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows with premium <= 0."""
    return _rule_job("invalid_premium")(spark, root)


def recovery_exceeds_claim(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows that recovered more than was claimed."""
    return _rule_job("recovery_exceeds_claim")(spark, root)


def net_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows whose stored net claim is off from claimed minus recovered by more than 0.0001."""
    columns = (*quality.ISSUE_COLUMNS[:-1], "reported_net_claim", "net_claim")
    return quality.issue_rows(read_claims(spark, root), quality.rule_predicate("net_claim_mismatch"), columns)


def status_domain(spark: SparkSession, root: str, allowed: str | None = None) -> DataFrame:
    """Claim rows whose non-NULL status is not exactly an allowed status."""
    pred = quality.invalid_status(quality.parse_allowed(allowed))
    return quality.issue_rows(read_claims(spark, root), pred)


INVALID_ROWS_SQL = """
SELECT claim_id, policy_id, policy_type, claim_amount, recovery_amount, claim_status,
       claim_amount - recovery_amount AS net_claim
FROM claims
WHERE recovery_amount > claim_amount OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')
"""


def invalid_rows(spark: SparkSession, root: str, allowed: str | None = None) -> DataFrame:
    """Claim rows breaking either business rule: recovery above claim, or a status outside the list."""
    statuses = quality.parse_allowed(allowed)
    pred = quality.rule_predicate("recovery_exceeds_claim") | quality.invalid_status(statuses)
    columns = ("claim_id", "policy_id", "policy_type", "claim_amount", "recovery_amount", "claim_status", "net_claim")
    return quality.issue_rows(read_claims(spark, root), pred, columns)


VIOLATION_ROWS_SQL = f"WITH {DUPLICATE_KEYS_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, claim_id, policy_id, policy_type, claim_amount, recovery_amount, premium, "
    f"claim_status, reported_net_claim, claim_amount - recovery_amount AS net_claim FROM claims WHERE {pred}"
    for name, pred in [*RULE_PREDICATES_SQL, ("duplicate_policy_id", "policy_id IN (SELECT policy_id FROM dup)")]
)


def violation_rows(spark: SparkSession, root: str, allowed: str | None = None) -> DataFrame:
    """One row per (rule, claims row) violation: the complete quarantine list."""
    return quality.violation_rows(read_claims(spark, root), quality.parse_allowed(allowed))


SAMPLES_SQL = (
    f"WITH {DUPLICATE_KEYS_CTE_SQL}, v AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, {ISSUE_COLUMNS_SQL} FROM claims WHERE {pred}"
        for name, pred in [*RULE_PREDICATES_SQL, ("duplicate_policy_id", "policy_id IN (SELECT policy_id FROM dup)")]
    )
    + "\n)\nSELECT rule, claim_id, policy_id, policy_type, claim_amount, recovery_amount, premium, claim_status, net_claim\n"
    "FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY rule ORDER BY claim_id) <= 5"
)


def samples(spark: SparkSession, root: str, n: int = presets.PREVIEW_ROWS, allowed: str | None = None) -> DataFrame:
    """Up to ``n`` rows per failing rule, those with the smallest claim_id."""
    return quality.issue_samples(read_claims(spark, root), n, quality.parse_allowed(allowed))


BY_TYPE_SQL = "\nUNION ALL\n".join(
    f"SELECT policy_type, '{name}' AS rule, COUNT(*) AS claim_rows, COUNT(*) FILTER (WHERE {pred}) AS violations "
    "FROM claims GROUP BY policy_type"
    for name, pred in RULE_PREDICATES_SQL
)


def by_type(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each row rule per policy type, zeros included."""
    return quality.violations_by_type(read_claims(spark, root))


REPEATED_DELIVERIES_SQL = "SELECT claim_id, COUNT(*) AS copies FROM claims GROUP BY claim_id HAVING COUNT(*) > 1"


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Claim ids delivered more than once, with their number of copies."""
    return quality.repeated_deliveries(read_claims(spark, root))


LATE_ARRIVALS_SQL = """
SELECT policy_type, COUNT(*) AS claim_rows,
       COUNT(*) FILTER (WHERE reported_at IS NULL) AS missing_report_time,
       COUNT(*) FILTER (WHERE loaded_at > reported_at + INTERVAL 7 DAYS) AS late_rows,
       CASE WHEN COUNT(reported_at) > 0
            THEN (COUNT(*) FILTER (WHERE loaded_at > reported_at + INTERVAL 7 DAYS)) / COUNT(reported_at) END AS late_share
FROM claims
GROUP BY policy_type
"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per policy type: rows, rows without report time, rows loaded more than 7 days late, late share."""
    return quality.late_arrivals_by_type(read_claims(spark, root))


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Policy holders written in more than one way (case, blanks or Unicode form)."""
    return quality.holder_name_variants(read_claims(spark, root))
