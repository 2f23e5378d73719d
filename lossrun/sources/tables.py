"""Read the claims fact table and its three lookups.

The fact table is read with a declared schema, never with types inferred
from values.  Lookup tables are read with their stored schema, conformed to
canonical names (see :mod:`lossrun.operators.conform`) and cast to the
declared canonical types.  Join keys are checked on both sides before any
job is planned, so a misconfigured run fails before it reads a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossrun import presets
from lossrun.operators.conform import SchemaError, conform_handlers, conform_rates, conform_status, require_column

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("policy_id", T.LongType()),
        T.StructField("policy_type", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("recovery_amount", T.DoubleType()),
        T.StructField("premium", T.DoubleType()),
        T.StructField("claim_status", T.StringType()),
        T.StructField("reported_net_claim", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CLAIMS = "claims"
RATES = "policy_rates"
HANDLERS = "claim_handlers"
STATUSES = "claim_statuses"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_claims(spark: SparkSession, root: str) -> DataFrame:
    """The raw claims table, cast to its declared schema.

    The stored types are read as they are and cast to the declared ones, so
    a source keeping amounts as DECIMAL or ids as INT reads the same; casts
    to an identical type are removed by the optimizer, so filters still
    reach the Parquet scan.
    """
    return to_claims_schema(spark.read.parquet(table_path(root, CLAIMS)))


def read_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lookup table as stored; conform it before use."""
    return spark.read.parquet(table_path(root, name))


class ClaimTables(NamedTuple):
    """The fact table and the three conformed lookups of one run."""

    claims: DataFrame
    rates: DataFrame
    handlers: DataFrame
    statuses: DataFrame
    handler_key: str = presets.HANDLER_JOIN_KEY
    status_key: str = presets.STATUS_JOIN_KEY


def conform_tables(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    statuses: DataFrame,
    handler_key: str = presets.HANDLER_JOIN_KEY,
    status_key: str = presets.STATUS_JOIN_KEY,
) -> ClaimTables:
    """Conform the lookups and check every join key on both sides."""
    rates_c = conform_rates(rates)
    handlers_c = conform_handlers(handlers, handler_key)
    statuses_c = conform_status(statuses, status_key)
    require_column(claims, "policy_type", CLAIMS)
    require_column(claims, handler_key, CLAIMS)
    require_column(claims, status_key, CLAIMS)
    return ClaimTables(claims, rates_c, handlers_c, statuses_c, handler_key, status_key)


def load_tables(
    spark: SparkSession,
    root: str,
    handler_key: str = presets.HANDLER_JOIN_KEY,
    status_key: str = presets.STATUS_JOIN_KEY,
    lookup_names: tuple[str, str, str] = (RATES, HANDLERS, STATUSES),
) -> ClaimTables:
    """Read claims and the lookups under ``root``, conform and check them."""
    rates_name, handlers_name, statuses_name = lookup_names
    return conform_tables(
        read_claims(spark, root),
        read_lookup(spark, root, rates_name),
        read_lookup(spark, root, handlers_name),
        read_lookup(spark, root, statuses_name),
        handler_key,
        status_key,
    )


def to_claims_schema(df: DataFrame, table: str = CLAIMS) -> DataFrame:
    """Cast a claims frame to the declared schema.

    claim_id and the columns the checks require must be present; the
    optional columns (customer name, stored net claim, timestamps) become
    typed NULLs when the source lacks them.  Columns that the schema doesn't
    name follow as they are.
    """
    required = ("claim_id", *presets.REQUIRED_COLUMNS)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise SchemaError(f"Columns {missing} not found in {table} columns: {df.columns}")
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in CLAIMS_SCHEMA.fields
        ],
        *[F.col(f"`{c}`") for c in df.columns if c.lower() not in {n.lower() for n in CLAIMS_SCHEMA.names}],
    )


def load_tables_jdbc(
    spark: SparkSession,
    url: str,
    options: dict[str, str] | None = None,
    claims_table: str = "dbo.Claims",
    lookup_tables: tuple[str, str, str] = ("dbo.PolicyRates", "dbo.ClaimHandlers", "dbo.ClaimStatus"),
    claims_partitioning: dict | None = None,
    handler_key: str = presets.HANDLER_JOIN_KEY,
    status_key: str = presets.STATUS_JOIN_KEY,
) -> ClaimTables:
    """Read the four tables from a relational database, conform and check them.

    Claims are scanned in parallel when ``claims_partitioning`` gives a
    numeric column, bounds and a partition count (see
    :func:`lossrun.sources.jdbc.scan_table`); the claims are then cast to
    the declared schema.  Lookups are small and read in one query each.
    """
    from lossrun.sources.jdbc import scan_table

    raw = scan_table(spark, url, claims_table, options, **(claims_partitioning or {}))
    claims = to_claims_schema(raw, claims_table)
    rates, handlers, statuses = (scan_table(spark, url, name, options) for name in lookup_tables)
    return conform_tables(claims, rates, handlers, statuses, handler_key, status_key)


def table_row_counts(tables: ClaimTables) -> DataFrame:
    """One row per table: table_name and the number of rows read.

    The four counts run as one job: each branch is a global count, unioned.
    """
    parts = [
        (CLAIMS, tables.claims),
        (RATES, tables.rates),
        (HANDLERS, tables.handlers),
        (STATUSES, tables.statuses),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
