"""Fill missing values of claims from other claims under the same policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.operators.common import attach_key_summary, computed_once
from lossrun.session import work_folder
from lossrun.sources.export import export_path, write_parquet
from lossrun.sources.tables import read_claims

#: Columns that all claims under a policy should agree on, in alphabetical order.
FILLED = ("customer_name", "policy_type", "premium")

FILL_MISSING_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
names AS (
  SELECT policy_id, customer_name AS name FROM c WHERE policy_id IS NOT NULL AND customer_name IS NOT NULL GROUP BY 1, 2
  QUALIFY ROW_NUMBER() OVER (PARTITION BY policy_id ORDER BY COUNT(*) DESC, customer_name) = 1),
types AS (
  SELECT policy_id, policy_type AS type FROM c WHERE policy_id IS NOT NULL AND policy_type IS NOT NULL GROUP BY 1, 2
  QUALIFY ROW_NUMBER() OVER (PARTITION BY policy_id ORDER BY COUNT(*) DESC, policy_type) = 1),
premiums AS (
  SELECT policy_id, premium AS usual FROM c WHERE policy_id IS NOT NULL AND premium IS NOT NULL GROUP BY 1, 2
  QUALIFY ROW_NUMBER() OVER (PARTITION BY policy_id ORDER BY COUNT(*) DESC, premium) = 1)
SELECT c.* REPLACE (COALESCE(policy_type, type) AS policy_type, COALESCE(customer_name, name) AS customer_name, COALESCE(premium, usual) AS premium),
       list_filter([CASE WHEN customer_name IS NULL AND name IS NOT NULL THEN 'customer_name' END,
                    CASE WHEN policy_type IS NULL AND type IS NOT NULL THEN 'policy_type' END,
                    CASE WHEN premium IS NULL AND usual IS NOT NULL THEN 'premium' END], lambda x: x IS NOT NULL) AS filled_columns
FROM c LEFT JOIN names USING (policy_id) LEFT JOIN types USING (policy_id) LEFT JOIN premiums USING (policy_id)
"""


def usual_values(claims: DataFrame) -> DataFrame:
    """(policy_id, usual, n): each policy's most frequent customer name, type and premium, and its number of rows without one.

    Of equally frequent values the smallest is taken.  Policies that lack nothing are left
    out.  Equal values are counted before they are shuffled.
    """
    entry = lambda i, name: F.struct(F.lit(i).alias("i"), *[(F.col(c) if c == name else F.lit(None).cast(claims.schema[c].dataType)).alias(c) for c in FILLED])
    values = claims.filter("policy_id IS NOT NULL").select("policy_id", F.inline(F.array(*[entry(i, c) for i, c in enumerate(FILLED)])))
    counts = values.groupBy("policy_id", "i", *FILLED).agg(F.count("*").alias("n"))
    given = lambda i, c: (F.col("i") == i) & F.col(c).isNotNull()
    usual = [F.min(F.when(given(i, c), F.struct(-F.col("n"), c)))[c].alias(c) for i, c in enumerate(FILLED)]
    missing = F.sum(F.when(F.coalesce(*[F.col(c).cast("string") for c in FILLED]).isNull(), F.col("n")))
    found = counts.groupBy("policy_id").agg(*usual, missing.alias("n")).filter("n > 0")
    return found.select("policy_id", F.struct(*FILLED).alias("usual"), "n")


def fill_missing(claims: DataFrame, log_path: str) -> DataFrame:
    """One row per claim_id with its missing names, types and premiums filled from claims under the same policy.

    Each column is filled on its own, from delivered values only; a value that no claim of the policy
    has stays NULL, and so do those of claims without a policy.  ``filled_columns`` lists what
    was filled.  Every filled value is saved at ``log_path`` (claim_id, column, value), which replaces
    an earlier log.  Only claims that lack a value are joined.
    """
    once = computed_once(claims.dropDuplicates(["claim_id"]), "claims")
    lacks = F.greatest(*[F.col(c).isNull() for c in FILLED])
    usual = computed_once(usual_values(once), "usual")
    matched = attach_key_summary(once.filter(lacks), usual, "policy_id", "n")

    def filled(name: str) -> Column:
        return F.col(name).isNull() & F.col(f"usual.{name}").isNotNull()

    changed = matched.withColumn("filled_columns", F.array_compact(F.array(*[F.when(filled(c), F.lit(c)) for c in FILLED])))
    changed = changed.withColumns({c: F.coalesce(F.col(c), F.col(f"usual.{c}")) for c in FILLED})
    changed = computed_once(changed.select(*once.columns, "filled_columns"), "filled")
    value = F.create_map(*[part for c in FILLED for part in (F.lit(c), F.col(c).cast("string"))])
    write_parquet(changed.select("claim_id", F.explode("filled_columns").alias("column"), value.alias("values")).select("claim_id", "column", F.col("values")[F.col("column")].alias("value")), log_path)
    return once.filter(~lacks).withColumn("filled_columns", F.array().cast("array<string>")).unionByName(changed)


def filled_claims(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """The stored claims with missing values filled; the change log goes to OUTPUT/filled_values."""
    folder = output_root or work_folder(spark, "exports", "claims_filled")
    return fill_missing(read_claims(spark, root), export_path(folder, "filled_values"))
