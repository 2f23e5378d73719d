"""Lookup enrichment and the demonstration joins of the claims job.

Lookups are small tables; each is broadcast after its row count
is checked, so the fact table is never shuffled for enrichment.  A lookup
that grows past the bound is joined with a hot-key split (see
:func:`lookup_join`), so a dominant policy type never lands in one task.  Keys match exactly and NULL matches nothing.  Lookup
keys are not de-duplicated: a key present twice multiplies its claims, as
the source data demands, so money must never be totalled over enriched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun import presets
from lossrun.functions.claims import net_claim
from lossrun.operators.common import HOT_KEY_ROWS, MAX_BROADCAST_ROWS, attach_key_summary, bounded_broadcast, computed_once


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``key`` (``inner``, ``left``, ``left_semi`` or ``left_anti``).

    Every lookup repeat is kept, so repeated keys multiply rows in inner
    and left joins.

    A lookup within the broadcast bound is broadcast.  A larger one is
    joined in two parts: rows of ``df`` whose key is hot (more than
    ``hot_rows`` rows) meet a broadcast of the lookup rows of those few
    keys, and only the other rows are shuffled, so a dominant key never
    lands whole in one task.  Rows without a key match nothing and are not
    shuffled either.
    """
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), on=key, how=how)
    if df.isStreaming:
        # A micro-batch is bounded; its stream-static join needs no key statistics.
        return df.join(lookup, on=key, how=how)
    keyed = df.filter(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot_keys = bounded_broadcast(computed_once(counts.filter(F.col("_rows") > hot_rows).select(key), "hot-keys"))
    hot_lookup = bounded_broadcast(lookup.join(hot_keys, on=key, how="left_semi"))
    hot_part = keyed.join(hot_keys, on=key, how="left_semi").join(hot_lookup, on=key, how=how)
    rest = keyed.join(hot_keys, on=key, how="left_anti").join(lookup, on=key, how=how)
    joined = hot_part.unionByName(rest)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(df.filter(F.col(key).isNull()), allowMissingColumns=True)


def with_rates(claims: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Claims joined to conformed rates on policy_type (``inner`` or ``left``)."""
    return lookup_join(claims, rates, "policy_type", how)


def rate_join(claims: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """claim_id, policy_type, claim_amount, rate_factor for the inner or left rate join."""
    return with_rates(claims, rates, how).select("claim_id", "policy_type", "claim_amount", "rate_factor")


def multi_join(
    claims: DataFrame, rates: DataFrame, handlers: DataFrame, handler_key: str = presets.HANDLER_JOIN_KEY
) -> DataFrame:
    """Two successive left joins: rates on policy_type, then handlers on the handler key."""
    joined = lookup_join(with_rates(claims, rates, "left"), handlers, handler_key, "left")
    return joined.select("claim_id", "policy_type", "claim_amount", "rate_factor", "handler_name")


def enrich(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    statuses: DataFrame,
    handler_key: str = presets.HANDLER_JOIN_KEY,
    status_key: str = presets.STATUS_JOIN_KEY,
) -> DataFrame:
    """Every claims column, net_claim, rate_factor, handler_name and the status details.

    Status-table columns that would collide with claims columns are
    prefixed ``status_`` (its policy_type becomes status_policy_type), so
    the result can be written out.
    """
    base_cols = [c for c in claims.columns if c != "net_claim"]
    base = claims.select(*base_cols, net_claim().alias("net_claim"))
    status_cols = [c for c in statuses.columns if c != status_key]
    renamed = statuses.select(
        F.col(status_key),
        *[F.col(c).alias(f"status_{c}" if c in base.columns or c in ("rate_factor", "handler_name") else c) for c in status_cols],
    )
    out = lookup_join(
        lookup_join(lookup_join(base, rates, "policy_type"), handlers, handler_key), renamed, status_key
    )
    extra = [c for c in renamed.columns if c != status_key]
    return out.select(*base.columns, "rate_factor", "handler_name", *extra)


def first_rows(claims: DataFrame, n: int, order: str = "claim_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a top-n, not a full sort)."""
    return claims.orderBy(F.col(order).asc_nulls_last()).limit(n)


def self_join_first(claims: DataFrame, n: int = presets.SELF_JOIN_ROWS) -> DataFrame:
    """Ordered pairs among the first ``n`` claims with equal non-NULL policy_type and claim_amount.

    A row pairs with itself and both orders of two rows appear.
    """
    head = first_rows(claims, n).select("claim_id", "policy_type", "claim_amount")
    a, b = head.alias("a"), head.alias("b")
    cond = (F.col("a.policy_type") == F.col("b.policy_type")) & (F.col("a.claim_amount") == F.col("b.claim_amount"))
    return a.join(b, cond, "inner").select(
        F.col("a.claim_id").alias("left_claim_id"),
        F.col("b.claim_id").alias("right_claim_id"),
        F.col("a.policy_type").alias("policy_type"),
        F.col("a.claim_amount").alias("amount1"),
    )


def self_join_pair_counts(claims: DataFrame) -> DataFrame:
    """Per (policy_type, claim_amount) key, both non-NULL: claim_rows n and pairs n * n.

    The size of the unlimited self-join, counted per key instead of emitted.
    """
    return (
        claims.filter(F.col("policy_type").isNotNull() & F.col("claim_amount").isNotNull())
        .groupBy("policy_type", "claim_amount")
        .agg(F.count(F.lit(1)).alias("claim_rows"))
        .select("policy_type", "claim_amount", "claim_rows", (F.col("claim_rows") * F.col("claim_rows")).alias("pairs"))
    )


def summary_join(claims: DataFrame) -> DataFrame:
    """Every claim with its type's total_net_claim and avg_claim; NULL types get NULLs."""
    summary = claims.groupBy("policy_type").agg(
        F.sum(net_claim()).alias("total_net_claim"),
        F.avg("claim_amount").alias("avg_claim"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return attach_key_summary(claims, summary, "policy_type", "_rows").select(
        "claim_id", "policy_type", "claim_amount", "total_net_claim", "avg_claim"
    )


def join_row_counts(
    claims: DataFrame,
    rates: DataFrame,
    handlers: DataFrame,
    handler_key: str = presets.HANDLER_JOIN_KEY,
    self_join_rows: int = presets.SELF_JOIN_ROWS,
) -> DataFrame:
    """(join_name, row_count) for the five demonstration joins, with default parameters."""
    parts = [
        ("join_inner", rate_join(claims, rates, "inner")),
        ("join_left", rate_join(claims, rates, "left")),
        ("join_multi", multi_join(claims, rates, handlers, handler_key)),
        ("join_self", self_join_first(claims, self_join_rows)),
        ("join_summary", summary_join(claims)),
    ]
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("join_name"), "row_count")
        for name, df in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
