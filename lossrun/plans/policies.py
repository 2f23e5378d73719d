"""Jobs over the terms of policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.functions.claims import net_claim, utc_date
from lossrun.operators.common import dealt_by, task_count
from lossrun.operators.spans import cover_spans
from lossrun.sources.tables import read_claims, table_path

COVER_SPANS_SQL = """
WITH t AS (SELECT DISTINCT term_id, policy_id, term_start, term_end FROM policy_terms WHERE policy_id IS NOT NULL AND term_start < term_end),
days AS (SELECT policy_id, unnest(generate_series(term_start, term_end - 1, INTERVAL 1 DAY))::DATE AS day FROM t),
counted AS (SELECT policy_id, day, CASE WHEN COUNT(*) > 1 THEN 'double' ELSE 'single' END AS kind FROM days GROUP BY ALL),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY policy_id, kind ORDER BY day) AS INTEGER) AS run FROM counted),
covered AS (SELECT policy_id, MIN(day) AS span_start, MAX(day) + 1 AS span_end, kind FROM runs GROUP BY policy_id, kind, run),
gaps AS (
  SELECT policy_id, span_end AS span_start, LEAD(span_start) OVER (PARTITION BY policy_id ORDER BY span_start) AS next, 'gap' AS kind FROM covered)
SELECT * FROM covered UNION ALL SELECT * FROM gaps WHERE next > span_start
"""


def terms_by_policy(terms: DataFrame) -> DataFrame:
    """The terms that cover a day of some policy, each once and together with the policy's others."""
    return dealt_by(terms.filter("policy_id IS NOT NULL AND term_start < term_end"), "policy_id").dropDuplicates(["policy_id", "term_id"])


def policy_cover_spans(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken cover, gaps and double cover of every policy, to find lapses and overlapping terms.

    Repeated deliveries of a term count once.
    """
    terms = spark.read.parquet(table_path(root, "policy_terms")).select("term_id", "policy_id", "term_start", "term_end")
    return cover_spans(terms_by_policy(terms), "policy_id", "term_start", "term_end")


YEAR_EXPOSURE_SQL = """
WITH t AS (
  SELECT DISTINCT term_id, policy_id, term_start, term_end, premium FROM policy_terms WHERE policy_id IS NOT NULL AND term_start < term_end),
days AS (
  SELECT policy_id, unnest(generate_series(term_start, term_end - 1, INTERVAL 1 DAY))::DATE AS day,
         COALESCE(premium, 0) / (term_end - term_start) AS earned FROM t),
covered AS (SELECT policy_id, year(day) AS year, COUNT(DISTINCT day) AS covered_days, SUM(earned) AS earned_premium FROM days GROUP BY ALL),
c AS (
  SELECT policy_id, year(reported_at) AS year, COUNT(*) AS claims, round(SUM(COALESCE(claim_amount - recovery_amount, 0)), 2) AS net_claims
  FROM (SELECT DISTINCT * FROM claims) GROUP BY ALL)
SELECT COALESCE(covered.policy_id, c.policy_id) AS policy_id, COALESCE(covered.year, c.year)::INTEGER AS year,
       COALESCE(covered_days, 0)::INTEGER AS covered_days, COALESCE(earned_premium, 0) AS earned_premium,
       COALESCE(claims, 0) AS claims, COALESCE(net_claims, 0) AS net_claims
FROM covered FULL JOIN c ON covered.policy_id = c.policy_id AND covered.year = c.year
"""


# A policy's claims are dealt over at most so many tasks by their numbers.
_CLAIM_PARTS = 64


def _by_year(spans: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each calendar year that a span of days touches, with its ``days`` in that ``year``."""
    years = spans.withColumn("year", F.explode(F.sequence(F.year(start), F.year(F.date_sub(end, 1)))))
    new_year = lambda year: F.make_date(year, F.lit(1), F.lit(1))
    days = F.datediff(F.least(F.col(end), new_year(F.col("year") + 1)), F.greatest(F.col(start), new_year(F.col("year"))))
    return years.withColumn("days", days)


def year_exposure(claims: DataFrame, terms: DataFrame) -> DataFrame:
    """Days covered, earned premium, claims and net cost of every policy in every calendar year.

    The base for pricing.  Repeated deliveries count once.  Days under several terms count
    once, but each term earns its premium evenly over its own days; terms without a policy or
    a day of cover are left out.  Claims count in the UTC year of their report, under a NULL
    policy or year if they lack one.  A policy's claims are dealt over several tasks and summed up
    by year there, so a policy with very many claims is no burden to one task.
    """
    tasks = task_count(terms, claims)
    terms = terms_by_policy(terms.select("term_id", "policy_id", "term_start", "term_end", "premium"))
    cover = _by_year(cover_spans(terms, "policy_id", "term_start", "term_end").filter("kind != 'gap'"), "span_start", "span_end")
    earned = F.coalesce("premium", F.lit(0.0)) * F.col("days") / F.datediff("term_end", "term_start")
    claims = claims.select("claim_id", "policy_id", "claim_amount", "recovery_amount", "reported_at").withColumn("part", F.pmod("claim_id", F.lit(_CLAIM_PARTS)))
    once = dealt_by(claims, "policy_id", "part").dropDuplicates(["policy_id", "part", "claim_id"])
    cents = F.round(F.coalesce(net_claim(), F.lit(0.0)) * 100).cast("long")
    reported = once.groupBy("policy_id", "part", F.year(utc_date("reported_at")).alias("year")).agg(F.count("*").alias("claims"), F.sum(cents).alias("cents"))
    parts = [
        cover.groupBy("policy_id", "year").agg(F.sum("days").alias("days")),
        _by_year(terms, "term_start", "term_end").groupBy("policy_id", "year").agg(F.sum(earned).alias("earned")),
        reported.drop("part"),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    rows = rows.repartition(tasks, "policy_id", "year")
    total = lambda column, zero: F.coalesce(F.sum(column), F.lit(zero))
    return rows.groupBy("policy_id", "year").agg(
        total("days", 0).cast("int").alias("covered_days"),
        total("earned", 0.0).alias("earned_premium"),
        total("claims", 0).cast("long").alias("claims"),
        (total("cents", 0) / 100).alias("net_claims"),
    )


def policy_year_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The pricing base of the stored claims and policy terms."""
    return year_exposure(read_claims(spark, root), spark.read.parquet(table_path(root, "policy_terms")))
