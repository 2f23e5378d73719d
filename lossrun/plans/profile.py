"""Profiles of the claims table, with net_claim appended as its last column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossrun.functions.claims import with_net_claim
from lossrun.operators import profiling
from lossrun.sources.tables import CLAIMS, read_claims, table_path

# The profiled columns in table order, net_claim last, with their type names.
PROFILED_COLUMNS = [
    ("claim_id", "bigint"),
    ("policy_id", "bigint"),
    ("policy_type", "string"),
    ("customer_name", "string"),
    ("claim_amount", "double"),
    ("recovery_amount", "double"),
    ("premium", "double"),
    ("claim_status", "string"),
    ("reported_net_claim", "double"),
    ("reported_at", "timestamp"),
    ("loaded_at", "timestamp"),
    ("net_claim", "double"),
]
NUMERIC_COLUMNS = [name for name, kind in PROFILED_COLUMNS if kind in ("bigint", "double")]
PROFILED_VIEW_SQL = "(SELECT *, claim_amount - recovery_amount AS net_claim FROM claims)"


def profiled_claims(spark: SparkSession, root: str) -> DataFrame:
    """The claims table as stored, with net_claim appended, as every profile sees it."""
    return with_net_claim(spark.read.parquet(table_path(root, CLAIMS)))


ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM claims"


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of claim rows."""
    return profiling.row_count(read_claims(spark, root))


SCHEMA_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type
FROM (SELECT ROW_NUMBER() OVER () AS position, column_name, column_type AS data_type
      FROM (DESCRIBE SELECT *, claim_amount - recovery_amount AS net_claim FROM claims)) d
"""


def schema(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and type of every profiled column."""
    return profiling.schema_rows(profiled_claims(spark, root))


NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {PROFILED_VIEW_SQL} p"
    for c, _ in PROFILED_COLUMNS
)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every profiled column."""
    return profiling.null_counts(profiled_claims(spark, root))


DISTINCT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM {PROFILED_VIEW_SQL} p"
    for c, _ in PROFILED_COLUMNS
)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL values of every profiled column."""
    return profiling.distinct_counts(profiled_claims(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values of every profiled column (HLL sketches, about 0.4% relative error)."""
    return profiling.approx_distinct_counts(profiled_claims(spark, root))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{kind}' AS data_type, "
    f"COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count FROM {PROFILED_VIEW_SQL} p"
    for i, (c, kind) in enumerate(PROFILED_COLUMNS)
)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, NULLs and distinct values of every profiled column together."""
    return profiling.column_profile(profiled_claims(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """count, min, approximate quartiles, max, mean and stddev of every numeric column."""
    return profiling.numeric_summary(profiled_claims(spark, root))


EXACT_QUARTILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS count,
       MIN(v) FILTER (WHERE rn >= CEIL(0.25 * n)) AS p25,
       MIN(v) FILTER (WHERE rn >= CEIL(0.5 * n)) AS p50,
       MIN(v) FILTER (WHERE rn >= CEIL(0.75 * n)) AS p75
FROM (SELECT CAST({c} AS DOUBLE) AS v, ROW_NUMBER() OVER (ORDER BY {c}) AS rn, COUNT(*) OVER () AS n
      FROM {PROFILED_VIEW_SQL} p WHERE {c} IS NOT NULL) q"""
    for c in NUMERIC_COLUMNS
)


def exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles (no interpolation) of every numeric column."""
    return profiling.exact_quartiles(profiled_claims(spark, root))


TOP_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c} ASC NULLS LAST) AS INTEGER) AS rank,
       {c} AS value, COUNT(*) AS frequency
FROM claims GROUP BY {c}) t WHERE rank <= 10"""
    for c in ("policy_type", "claim_status", "customer_name")
)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values of policy_type, claim_status and customer_name."""
    return profiling.top_values(read_claims(spark, root))


def claim_quartiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of claimed amount per policy type."""
    return profiling.quartiles_by_group(read_claims(spark, root), "policy_type", "claim_amount")
