"""Lookup conformance, table loading, joins and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun import presets
from lossrun.operators import joins, pivot
from lossrun.operators.conform import conform_handlers, conform_rates, conform_status
from lossrun.session import work_folder
from lossrun.sources import export
from lossrun.sources.tables import HANDLERS, RATES, STATUSES, load_tables, read_claims, read_lookup, table_row_counts

CONFORM_RATES_SQL = "SELECT policy_type, rate AS rate_factor FROM policy_rates"


def rates(spark: SparkSession, root: str) -> DataFrame:
    """The rates lookup as policy_type, rate_factor."""
    return conform_rates(read_lookup(spark, root, RATES))


CONFORM_HANDLERS_SQL = "SELECT policy_type, handler AS handler_name FROM claim_handlers"


def handlers(spark: SparkSession, root: str, key: str = presets.HANDLER_JOIN_KEY) -> DataFrame:
    """The handlers lookup as its join key and handler_name."""
    return conform_handlers(read_lookup(spark, root, HANDLERS), key)


CONFORM_STATUS_SQL = (
    "SELECT policy_type, status AS claim_status, description AS status_description, amount FROM claim_statuses"
)


def statuses(spark: SparkSession, root: str, key: str = presets.STATUS_JOIN_KEY) -> DataFrame:
    """The status lookup as policy_type, claim_status, status_description, amount."""
    return conform_status(read_lookup(spark, root, STATUSES), key)


LOAD_TABLES_SQL = """
SELECT 'claims' AS table_name, COUNT(*) AS row_count FROM claims
UNION ALL SELECT 'policy_rates', COUNT(*) FROM policy_rates
UNION ALL SELECT 'claim_handlers', COUNT(*) FROM claim_handlers
UNION ALL SELECT 'claim_statuses', COUNT(*) FROM claim_statuses
"""


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read, conform and check the four tables; report rows read per table."""
    return table_row_counts(load_tables(spark, root))


JOIN_INNER_SQL = """
SELECT c.claim_id, c.policy_type, c.claim_amount, r.rate AS rate_factor
FROM claims c JOIN policy_rates r ON c.policy_type = r.policy_type
"""


def inner(spark: SparkSession, root: str) -> DataFrame:
    """Claims with a rate for their exact policy type, with the rate factor."""
    return joins.rate_join(read_claims(spark, root), rates(spark, root), "inner")


JOIN_LEFT_SQL = """
SELECT c.claim_id, c.policy_type, c.claim_amount, r.rate AS rate_factor
FROM claims c LEFT JOIN policy_rates r ON c.policy_type = r.policy_type
"""


def left(spark: SparkSession, root: str) -> DataFrame:
    """All claims with their type's rate factor, NULL where there is none."""
    return joins.rate_join(read_claims(spark, root), rates(spark, root), "left")


JOIN_MULTI_SQL = """
SELECT c.claim_id, c.policy_type, c.claim_amount, r.rate AS rate_factor, h.handler AS handler_name
FROM claims c
LEFT JOIN policy_rates r ON c.policy_type = r.policy_type
LEFT JOIN claim_handlers h ON c.policy_type = h.policy_type
"""


def multi(spark: SparkSession, root: str) -> DataFrame:
    """All claims with rate factor and handler name, by two left joins."""
    return joins.multi_join(read_claims(spark, root), rates(spark, root), handlers(spark, root))


ENRICH_SQL = """
SELECT c.*, c.claim_amount - c.recovery_amount AS net_claim, r.rate AS rate_factor,
       h.handler AS handler_name, s.policy_type AS status_policy_type,
       s.description AS status_description, s.amount
FROM claims c
LEFT JOIN policy_rates r ON c.policy_type = r.policy_type
LEFT JOIN claim_handlers h ON c.policy_type = h.policy_type
LEFT JOIN claim_statuses s ON c.claim_status = s.status
"""


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with net claim, rate, handler and status details: the exported table."""
    t = load_tables(spark, root)
    return joins.enrich(t.claims, t.rates, t.handlers, t.statuses, t.handler_key, t.status_key)


SELF_JOIN_SQL = """
WITH head AS (SELECT claim_id, policy_type, claim_amount FROM claims ORDER BY claim_id LIMIT 50)
SELECT a.claim_id AS left_claim_id, b.claim_id AS right_claim_id, a.policy_type, a.claim_amount AS amount1
FROM head a JOIN head b ON a.policy_type = b.policy_type AND a.claim_amount = b.claim_amount
"""


def self_join(spark: SparkSession, root: str, n: int = presets.SELF_JOIN_ROWS) -> DataFrame:
    """Ordered pairs of equal type and amount among the first ``n`` claims."""
    return joins.self_join_first(read_claims(spark, root), n)


SELF_PAIR_COUNTS_SQL = """
SELECT policy_type, claim_amount, COUNT(*) AS claim_rows, COUNT(*) * COUNT(*) AS pairs
FROM claims
WHERE policy_type IS NOT NULL AND claim_amount IS NOT NULL
GROUP BY policy_type, claim_amount
"""


def self_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of the whole-table self-join on type and amount, per key."""
    return joins.self_join_pair_counts(read_claims(spark, root))


SUMMARY_JOIN_SQL = """
SELECT c.claim_id, c.policy_type, c.claim_amount, s.total_net_claim, s.avg_claim
FROM claims c
LEFT JOIN (SELECT policy_type, SUM(claim_amount - recovery_amount) AS total_net_claim,
                  AVG(claim_amount) AS avg_claim
           FROM claims GROUP BY policy_type) s
  ON c.policy_type = s.policy_type
"""


def summary(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with its type's total net claim and mean claimed amount."""
    return joins.summary_join(read_claims(spark, root))


JOIN_COUNTS_SQL = f"""
SELECT 'join_inner' AS join_name, COUNT(*) AS row_count FROM ({JOIN_INNER_SQL}) j
UNION ALL SELECT 'join_left', COUNT(*) FROM ({JOIN_LEFT_SQL}) j
UNION ALL SELECT 'join_multi', COUNT(*) FROM ({JOIN_MULTI_SQL}) j
UNION ALL SELECT 'join_self', COUNT(*) FROM ({SELF_JOIN_SQL}) j
UNION ALL SELECT 'join_summary', COUNT(*) FROM ({SUMMARY_JOIN_SQL}) j
"""


def counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five demonstration joins."""
    return joins.join_row_counts(read_claims(spark, root), rates(spark, root), handlers(spark, root))


EXPORT_ENRICHED_SQL = ENRICH_SQL


def export_enriched(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the enriched claims to OUTPUT/joined (replacing it) and return them read back."""
    out = output_root or work_folder(spark, "exports", "export_enriched_claims")
    return export.export_enriched(spark, enriched(spark, root), out)


def export_pivot(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the status pivot to OUTPUT/pivot (replacing it) and return it read back."""
    out = output_root or work_folder(spark, "exports", "export_status_pivot")
    table = pivot.status_pivot(statuses(spark, root))
    return export.export_pivot(spark, table, out)
