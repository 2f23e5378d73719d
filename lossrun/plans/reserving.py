"""Reserves for reported claims by the chain-ladder method.

Claims of a quarter keep arriving for a while.  The run-off triangle shows how each
report quarter's total grew from quarter to quarter; the growth of older quarters gives
factors, and these project what the younger ones will cost in the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.functions.claims import net_claim, utc_date
from lossrun.session import work_folder
from lossrun.sources.export import export_path, write_parquet
from lossrun.sources.tables import read_claims


def _quarter(date: Column) -> Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def run_off_triangle(claims: DataFrame, as_of: dt.date) -> DataFrame:
    """(policy_type, quarter, age, k, total): cents of a report quarter's claims loaded by the end of the k-th quarter after it.

    Each claim_id counts once; types are trimmed and upper-cased, a NULL is one type.  Claims
    reported or loaded on or after ``as_of``, the first day of a quarter, are left out.  ``age`` is the number of later quarters that have
    ended by then, and k runs from 0 to it.  All claims are summed up before anything is
    joined, so what follows has a few rows for each type and quarter.
    """
    columns = ["claim_id", "policy_type", "claim_amount", "recovery_amount", "reported_at", "loaded_at"]
    reported, loaded = utc_date("reported_at"), utc_date("loaded_at")
    known = claims.select(*columns).filter((reported < F.lit(as_of)) & (loaded < F.lit(as_of))).dropDuplicates(["claim_id"])
    delay = F.greatest(F.lit(0), _quarter(loaded) - _quarter(reported)).alias("delay")
    cents = F.round(F.coalesce(net_claim(), F.lit(0.0)) * 100).cast("bigint")
    sums = known.groupBy(F.upper(F.trim("policy_type")).alias("policy_type"), _quarter(reported).alias("quarter"), delay).agg(F.sum(cents).alias("cents"))
    age = as_of.year * 4 + (as_of.month - 1) // 3 - 1 - F.col("quarter")
    # An amount counts from the quarter it was loaded in up to the last one.
    each = sums.select("policy_type", "quarter", age.alias("age"), "delay", "cents", F.explode(F.sequence(F.lit(0), age)).alias("k"))
    return each.groupBy("policy_type", "quarter", "age", "k").agg(F.sum(F.when(F.col("delay") <= F.col("k"), F.col("cents")).otherwise(0)).alias("total"))


def development_factors(triangle: DataFrame) -> DataFrame:
    """(policy_type, k, factor): growth from the k-th to the next quarter over all report quarters that have both.

    A factor is 1 unless both totals are positive.
    """
    here = triangle.filter("k < age").select("policy_type", "k", F.col("total").alias("before"), F.lit(0).cast("bigint").alias("after"))
    following = triangle.filter("k > 0").select("policy_type", (F.col("k") - 1).alias("k"), F.lit(0).cast("bigint").alias("before"), F.col("total").alias("after"))
    sums = here.unionByName(following).groupBy("policy_type", "k").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    grown = F.when((F.col("before") > 0) & (F.col("after") > 0), F.col("after") / F.col("before")).otherwise(1.0)
    return sums.select("policy_type", "k", grown.alias("factor"))


RESERVE_SQL = """
WITH c AS (
  SELECT upper(trim(policy_type, ' ')) AS policy_type, year(reported_at) * 4 + quarter(reported_at) - 1 AS q,
         year(loaded_at) * 4 + quarter(loaded_at) - 1 AS l, round(COALESCE(claim_amount - recovery_amount, 0) * 100)::BIGINT AS cents
  FROM (SELECT DISTINCT * FROM claims) WHERE reported_at < TIMESTAMP '2026-01-01' AND loaded_at < TIMESTAMP '2026-01-01'),
quarters AS (SELECT DISTINCT policy_type, q, 2026 * 4 - 1 - q AS age FROM c),
places AS (SELECT *, unnest(range(age + 1)) AS k FROM quarters),
t AS (
  SELECT p.policy_type, p.q, p.age, p.k, SUM(CASE WHEN c.l <= p.q + p.k THEN cents ELSE 0 END) AS total
  FROM places p JOIN c ON p.policy_type IS NOT DISTINCT FROM c.policy_type AND p.q = c.q GROUP BY ALL),
f AS (
  SELECT a.policy_type, a.k, CASE WHEN SUM(a.total) > 0 AND SUM(b.total) > 0 THEN SUM(b.total) / SUM(a.total) ELSE 1 END AS factor
  FROM t a JOIN t b ON a.policy_type IS NOT DISTINCT FROM b.policy_type AND a.q = b.q AND b.k = a.k + 1 GROUP BY ALL)
SELECT t.policy_type, make_date(t.q // 4, t.q % 4 * 3 + 1, 1) AS report_quarter, t.age::INTEGER AS age, t.total / 100 AS reported_total,
       COALESCE(product(f.factor), 1) AS development_factor, t.total / 100 * COALESCE(product(f.factor), 1) AS projected_total
FROM t LEFT JOIN f ON t.policy_type IS NOT DISTINCT FROM f.policy_type AND f.k >= t.age WHERE t.k = t.age GROUP BY t.policy_type, t.q, t.age, t.total
"""


def reserve_run(spark: SparkSession, root: str, output_root: str | None = None, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Projected final cost of reported claims per policy type and report quarter.

    Saves the triangle and the factors as OUTPUT/triangle and OUTPUT/factors; a rerun
    replaces them.
    """
    folder = output_root or work_folder(spark, "exports", "claims_reserves")

    def save(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, export_path(folder, name))
        return spark.read.schema(df.schema).parquet(export_path(folder, name))

    triangle = save(run_off_triangle(read_claims(spark, root), as_of), "triangle")
    factors = save(development_factors(triangle), "factors").withColumnRenamed("policy_type", "_type").withColumnRenamed("k", "_k")
    latest = triangle.filter("k = age")
    ahead = latest.join(factors, F.col("policy_type").eqNullSafe(F.col("_type")) & (F.col("_k") >= F.col("age")), "left")
    grown = ahead.groupBy("policy_type", "quarter", "age", "total").agg(F.coalesce(F.product("factor"), F.lit(1.0)).alias("development_factor"))
    first = F.make_date(F.floor(F.col("quarter") / 4).cast("int"), F.col("quarter") % 4 * 3 + 1, F.lit(1))
    reported = F.col("total") / 100
    return grown.select(
        "policy_type", first.alias("report_quarter"), F.col("age").cast("int"), reported.alias("reported_total"), "development_factor", (reported * F.col("development_factor")).alias("projected_total")
    )
