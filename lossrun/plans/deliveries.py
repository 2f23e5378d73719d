"""Jobs over the raw deliveries of claims and policy terms, each record counted once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun import presets
from lossrun.functions.claims import composed, net_claim, single_spaced, utc_date, with_net_claim
from lossrun.operators.common import task_count
from lossrun.operators.joins import lookup_join
from lossrun.operators.name_groups import name_groups
from lossrun.operators.quality import row_rules
from lossrun.plans.policies import terms_by_policy
from lossrun.session import work_folder
from lossrun.sources.export import write_parquet
from lossrun.sources.tables import CLAIMS, read_claims, table_path

#: A claim loaded longer than this after its report is late.
LATE_AFTER = "INTERVAL 7 DAYS"


def claims_once(spark: SparkSession, root: str) -> DataFrame:
    """One row per claim_id, in all stored columns; repeated deliveries are equal in every column."""
    return spark.read.parquet(table_path(root, CLAIMS)).dropDuplicates(["claim_id"])


LATE_CLAIMS_SQL = """
WITH once AS (
  SELECT DISTINCT claim_id, policy_type, reported_at, loaded_at, claim_amount,
         loaded_at > reported_at + INTERVAL 7 DAYS AS late
  FROM claims)
SELECT policy_type, CAST(date_trunc('month', reported_at) AS DATE) AS report_month,
       COUNT(*) AS claims,
       CASE WHEN MAX(reported_at) IS NOT NULL THEN COUNT(*) FILTER (WHERE late) END AS late_claims,
       CASE WHEN MAX(reported_at) IS NOT NULL THEN COUNT(*) FILTER (WHERE late) / CAST(COUNT(*) AS DOUBLE) END AS late_share,
       CASE WHEN MAX(reported_at) IS NOT NULL THEN COALESCE(SUM(claim_amount) FILTER (WHERE late), 0) END AS late_amount
FROM once GROUP BY ALL
"""


def late_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims per policy type and report month, with number, share and amount of the late ones.

    Claims without a report time have a NULL month and NULL late measures.
    """
    columns = ["claim_id", "policy_type", "reported_at", "loaded_at", "claim_amount"]
    once = read_claims(spark, root).select(*columns).dropDuplicates(["claim_id"])
    late = F.col("loaded_at") > F.col("reported_at") + F.expr(LATE_AFTER)
    month = F.trunc(utc_date("reported_at"), "month")
    rows = once.groupBy("policy_type", month.alias("report_month")).agg(
        F.count("*").alias("claims"),
        F.count_if(late).alias("late_claims"),
        F.coalesce(F.sum(F.when(late, F.col("claim_amount"))), F.lit(0.0)).alias("late_amount"),
    )
    known = lambda value: F.when(F.col("report_month").isNotNull(), value)
    return rows.select(
        "policy_type",
        "report_month",
        "claims",
        known(F.col("late_claims")).alias("late_claims"),
        known(F.col("late_claims") / F.col("claims")).alias("late_share"),
        known(F.col("late_amount")).alias("late_amount"),
    )


def _type(column: str = "policy_type") -> Column:
    return F.upper(F.trim(F.col(column))).alias("policy_type")


LOSS_RATIO_SQL = """
WITH c AS (
  SELECT UPPER(TRIM(policy_type)) AS policy_type, claim_amount - recovery_amount AS net, 0.0 AS earned
  FROM (SELECT DISTINCT * FROM claims) WHERE reported_at IS NULL OR reported_at < TIMESTAMP '2026-01-01'
  UNION ALL SELECT UPPER(TRIM(policy_type)), 0.0, 0.0 FROM claims
  UNION ALL
  SELECT UPPER(TRIM(policy_type)), 0.0,
         CASE WHEN term_end > term_start
              THEN premium * GREATEST(0, LEAST(term_end, DATE '2026-01-01') - term_start) / (term_end - term_start) END
  FROM (SELECT DISTINCT * FROM policy_terms)),
t AS (SELECT policy_type, COALESCE(SUM(net), 0) AS net_claims, COALESCE(SUM(earned), 0) AS earned_premium FROM c GROUP BY 1)
SELECT *, CASE WHEN earned_premium > 0 THEN net_claims / earned_premium END AS loss_ratio FROM t
"""


def loss_ratio(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Net claims over the premium earned before ``as_of``, per policy type whatever its case and outer blanks.

    A term earns its premium evenly over its days; one without a premium or a
    valid span earns nothing.
    """
    claims = read_claims(spark, root).select("claim_id", "policy_type", "claim_amount", "recovery_amount", "reported_at").dropDuplicates(["claim_id"])
    counts = F.col("reported_at").isNull() | (utc_date("reported_at") < F.lit(as_of))
    losses = claims.groupBy(_type()).agg(F.sum(F.when(counts, net_claim())).alias("net"), F.lit(0.0).alias("earned"))
    terms = spark.read.parquet(table_path(root, "policy_terms")).select("term_id", "policy_type", "term_start", "term_end", "premium").dropDuplicates(["term_id"])
    days = F.datediff("term_end", "term_start")
    past = F.greatest(F.lit(0), F.least(days, F.datediff(F.lit(as_of), "term_start")))
    premiums = terms.groupBy(_type()).agg(F.lit(0.0).alias("net"), F.sum(F.when(days >= 1, F.col("premium") * past / days)).alias("earned"))
    both = losses.unionByName(premiums).groupBy("policy_type").agg(
        F.coalesce(F.sum("net"), F.lit(0.0)).alias("net_claims"), F.coalesce(F.sum("earned"), F.lit(0.0)).alias("earned_premium")
    )
    return both.withColumn("loss_ratio", F.when(F.col("earned_premium") > 0, F.col("net_claims") / F.col("earned_premium")))


COVER_CHECK_SQL = """
WITH c AS (SELECT DISTINCT claim_id, policy_id, reported_at FROM claims),
t AS (SELECT DISTINCT term_id, policy_id, term_start, term_end FROM policy_terms),
best AS (
  SELECT c.claim_id, t.term_id, t.term_start, t.term_end
  FROM c JOIN t ON c.policy_id = t.policy_id
   AND CAST(c.reported_at AS DATE) >= t.term_start AND CAST(c.reported_at AS DATE) < t.term_end
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.claim_id ORDER BY t.term_start DESC, t.term_id DESC) = 1)
SELECT c.claim_id, c.policy_id, c.reported_at, b.term_id, b.term_start, b.term_end,
       CASE WHEN c.policy_id IS NOT NULL AND c.reported_at IS NOT NULL THEN b.term_id IS NOT NULL END AS covered
FROM c LEFT JOIN best b USING (claim_id)
"""


def cover_check(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with the policy term in force on the day it was reported, to find claims made without cover.

    A term covers the days from its start up to, not including, its end.  Of
    several such terms the latest start counts, then the largest term_id.
    ``covered`` is NULL for claims without a policy or a report time.
    Each claim meets the list of its policy's terms, so it stays one row until repeated deliveries are dropped.
    """
    claims = read_claims(spark, root).select("claim_id", "policy_id", "reported_at")
    terms = spark.read.parquet(table_path(root, "policy_terms")).select("policy_id", "term_id", "term_start", "term_end")
    of_policy = terms_by_policy(terms).groupBy("policy_id").agg(F.collect_list(F.struct("term_start", "term_id", "term_end")).alias("terms"))
    day = utc_date("reported_at")
    term = F.array_max(F.filter("terms", lambda t: (t.term_start <= day) & (day < t.term_end)))
    known = F.col("policy_id").isNotNull() & F.col("reported_at").isNotNull()
    matched = lookup_join(claims, of_policy, "policy_id").withColumn("term", term).select(
        "claim_id", "policy_id", "reported_at", "term.term_id", "term.term_start", "term.term_end", F.when(known, F.col("term").isNotNull()).alias("covered")
    )
    return matched.repartition(task_count(claims), "claim_id").dropDuplicates(["claim_id"])


HOLDER_HISTORY_SQL = """
SELECT NULLIF(nfc_normalize(regexp_replace(trim(lower(customer_name)), ' +', ' ', 'g')), '') AS holder,
       COUNT(*) AS claims, COUNT(DISTINCT policy_id) AS policies, SUM(claim_amount) AS total_claim_amount,
       SUM(recovery_amount) AS total_recovery, SUM(claim_amount - recovery_amount) AS total_net_claim,
       MAX(claim_amount) AS largest_claim, MIN(reported_at) AS first_reported, MAX(reported_at) AS last_reported
FROM (SELECT DISTINCT * FROM claims) GROUP BY 1
"""


def holder_name(name: str = "customer_name") -> Column:
    """A holder's name in lower case, single-spaced and composed; NULL if nothing is left."""
    return F.nullif(composed(single_spaced(F.lower(name))), F.lit(""))


def holder_history(spark: SparkSession, root: str) -> DataFrame:
    """Claims, policies, amounts and report dates per policy holder, for account reviews.

    Case, outer spaces, runs of inner spaces and Unicode composition don't tell
    holders apart; claims without a name form one row with a NULL holder.  Rows
    are combined per exact name and policy first, so a holder with very many
    claims reaches later steps as a few rows.
    """
    columns = ["claim_id", "policy_id", "customer_name", "claim_amount", "recovery_amount", "reported_at"]
    once = read_claims(spark, root).select(*columns).dropDuplicates(["claim_id"])
    pairs = once.groupBy("customer_name", "policy_id").agg(
        F.count("*").alias("claims"),
        F.sum("claim_amount").alias("claimed"),
        F.sum("recovery_amount").alias("recovered"),
        F.sum(net_claim()).alias("net"),
        F.max("claim_amount").alias("largest"),
        F.min("reported_at").alias("first"),
        F.max("reported_at").alias("last"),
    )
    return pairs.withColumn("holder", holder_name()).groupBy("holder").agg(
        F.sum("claims").alias("claims"),
        F.count_distinct("policy_id").alias("policies"),
        F.sum("claimed").alias("total_claim_amount"),
        F.sum("recovered").alias("total_recovery"),
        F.sum("net").alias("total_net_claim"),
        F.max("largest").alias("largest_claim"),
        F.min("first").alias("first_reported"),
        F.max("last").alias("last_reported"),
    )


def holder_groups(claims: DataFrame) -> DataFrame:
    """Policy holders whose names differ only by typing errors, grouped so that their claims can be reviewed together.

    ``claims`` needs claim_id and ``name``, as :func:`holder_name` conforms it.  Repeated
    deliveries count once, claims without a name not at all.  See ``name_groups`` for the columns.
    """
    once = claims.select("claim_id", "name").dropDuplicates(["claim_id"])
    return name_groups(once.groupBy("name").agg(F.count("*").alias("claims")))


def clean_load(spark: SparkSession, root: str, output_root: str | None = None, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> DataFrame:
    """One conformed row per claim with the quality rules it breaks, saved as clean and quarantined claims.

    Types are trimmed and upper-cased, statuses take the spelling of the allowed
    one they match, names get single spaces and composed Unicode.  Claims that
    break no rule go to OUTPUT/table=clean, the others to OUTPUT/table=quarantine,
    in one write that replaces an earlier load (``_table`` if claims have a column ``table``).  Returns both, read back.
    """
    once = read_claims(spark, root).dropDuplicates(["claim_id"])
    status = F.trim("claim_status")
    spelled = F.coalesce(*[F.when(F.lower(status) == name.lower(), F.lit(name)) for name in allowed], status)
    conformed = with_net_claim(
        once.withColumns({"policy_type": F.upper(F.trim("policy_type")), "claim_status": spelled, "customer_name": single_spaced(composed("customer_name"))})
    )
    broken = [F.when(test, F.lit(name)) for name, test in sorted(row_rules(allowed), key=lambda rule: rule[0])]
    judged = conformed.withColumn("failed_rules", F.array_compact(F.array(*broken)))
    part = "table"
    while part in judged.columns:
        part = f"_{part}"
    marked = judged.withColumn(part, F.when(F.size("failed_rules") == 0, "clean").otherwise("quarantine"))
    path = output_root or work_folder(spark, "exports", "claims_load")
    write_parquet(marked, path, partition_by=[part])
    return spark.read.schema(marked.schema).parquet(path).select(*judged.columns)


CLEAN_LOAD_SQL = """
WITH c AS (
  SELECT DISTINCT * REPLACE (
    upper(trim(policy_type, ' ')) AS policy_type,
    CASE lower(trim(claim_status, ' ')) WHEN 'approved' THEN 'Approved' WHEN 'pending' THEN 'Pending'
         WHEN 'rejected' THEN 'Rejected' ELSE trim(claim_status, ' ') END AS claim_status,
    regexp_replace(trim(nfc_normalize(customer_name), ' '), ' +', ' ', 'g') AS customer_name),
    claim_amount - recovery_amount AS net_claim
  FROM claims)
SELECT *, list_filter([
    CASE WHEN premium <= 0 THEN 'invalid_premium' END,
    CASE WHEN claim_status NOT IN ('Approved', 'Pending', 'Rejected') THEN 'invalid_status' END,
    CASE WHEN claim_amount < 0 THEN 'negative_claim' END,
    CASE WHEN recovery_amount < 0 THEN 'negative_recovery' END,
    CASE WHEN abs(reported_net_claim - net_claim) > 0.0001 THEN 'net_claim_mismatch' END,
    CASE WHEN claim_amount IS NULL THEN 'null_claim_amount' END,
    CASE WHEN claim_status IS NULL THEN 'null_claim_status' END,
    CASE WHEN policy_id IS NULL THEN 'null_policy_id' END,
    CASE WHEN policy_type IS NULL THEN 'null_policy_type' END,
    CASE WHEN premium IS NULL THEN 'null_premium' END,
    CASE WHEN recovery_amount IS NULL THEN 'null_recovery_amount' END,
    CASE WHEN recovery_amount > claim_amount THEN 'recovery_exceeds_claim' END], lambda x: x IS NOT NULL) AS failed_rules
FROM c
"""
