"""Data-quality rules over the claims table.

A rule is broken only when its test is TRUE, so NULL operands pass every
comparison rule (the not-null rules report them).  Row rules are plain
predicates: all twelve are counted in one aggregate over one scan.  The
duplicate-policy rule needs a grouping by ``policy_id``; it is a two-phase
aggregate (a fleet policy holding a tenth of all claims costs one partial
row per task).  Matching rows back to duplicate keys splits the hot keys
off first: their rows are recognised through a broadcast of the few hot
keys, and only the remaining rows are shuffled by policy_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun import presets
from lossrun.functions.claims import net_claim
from lossrun.operators.common import HOT_KEY_ROWS, bounded_broadcast, computed_once

DUPLICATE_RULE = "duplicate_policy_id"

# Columns shown for rows that break a rule.
ISSUE_COLUMNS = (
    "claim_id",
    "policy_id",
    "policy_type",
    "claim_amount",
    "recovery_amount",
    "premium",
    "claim_status",
    "net_claim",
)


def parse_allowed(allowed: str | Sequence[str] | None) -> list[str]:
    """Allowed statuses from a comma-separated string or a list: trimmed, blanks dropped."""
    if allowed is None:
        return list(presets.ALLOWED_STATUSES)
    items = allowed.split(",") if isinstance(allowed, str) else list(allowed)
    return [s.strip() for s in items if s is not None and s.strip()]


def invalid_status(allowed: Sequence[str]) -> Column:
    """TRUE when claim_status is not exactly an allowed item; every row fails an empty list."""
    if not allowed:
        return F.lit(True)
    return ~F.col("claim_status").isin(list(allowed))


def row_rules(allowed: Sequence[str] = presets.ALLOWED_STATUSES, stored_net: str = "reported_net_claim") -> list[tuple[str, Column]]:
    """(rule name, violation predicate) for every row rule, in report order."""
    c, r = F.col("claim_amount"), F.col("recovery_amount")
    rules = [(f"null_{name}", F.col(name).isNull()) for name in presets.REQUIRED_COLUMNS]
    rules += [
        ("negative_claim", c < 0),
        ("negative_recovery", r < 0),
        ("invalid_premium", F.col("premium") <= 0),
        ("recovery_exceeds_claim", r > c),
        ("net_claim_mismatch", F.abs(F.col(stored_net) - (c - r)) > presets.NET_CLAIM_TOLERANCE),
        ("invalid_status", invalid_status(allowed)),
    ]
    # A NULL predicate counts as passing in filter, count_if and when alike,
    # so predicates stay plain comparisons that Parquet scans can push down.
    return rules


def rule_predicate(name: str, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> Column:
    """The violation predicate of one row rule."""
    return dict(row_rules(allowed))[name]


def issue_rows(claims: DataFrame, predicate: Column, columns: Sequence[str] = ISSUE_COLUMNS) -> DataFrame:
    """Rows breaking ``predicate``, with net_claim derived and the issue columns shown."""
    return claims.filter(predicate).select(*[net_claim().alias(c) if c == "net_claim" else F.col(c) for c in columns])


def duplicate_keys(claims: DataFrame, key: str = "policy_id") -> DataFrame:
    """Key values on more than one row, with claim_rows; NULL counts as one value."""
    return (
        claims.groupBy(key)
        .agg(F.count(F.lit(1)).alias("claim_rows"))
        .filter(F.col("claim_rows") > 1)
    )


def _flag_duplicates(claims: DataFrame, key: str = "policy_id", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Append ``_dup``: TRUE on rows whose non-NULL key occurs on two or more rows.

    Repeated keys are counted once.  Rows without a key pass by the joins, and
    those of hot keys meet a broadcast of these few keys, so no task receives
    all rows of one key.
    """
    keyed = claims.filter(F.col(key).isNotNull())
    repeated = computed_once(duplicate_keys(keyed, key).withColumnRenamed(key, "_dupkey"), "repeated-keys")
    hot = bounded_broadcast(repeated.filter(F.col("claim_rows") > hot_rows).select("_dupkey"))
    cold = repeated.filter(F.col("claim_rows") <= hot_rows).select("_dupkey")
    same = F.col(key) == F.col("_dupkey")
    hot_part = keyed.join(hot, same, "left_semi").withColumn("_dup", F.lit(True))
    rest = keyed.join(hot, same, "left_anti").join(cold, same, "left").withColumn("_dup", F.col("_dupkey").isNotNull()).drop("_dupkey")
    return hot_part.unionByName(rest).unionByName(claims.filter(F.col(key).isNull()).withColumn("_dup", F.lit(False)))


def duplicate_rows(
    claims: DataFrame, key: str = "policy_id", columns: Sequence[str] = ISSUE_COLUMNS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Every row whose non-NULL key occurs on two or more rows."""
    matched = _flag_duplicates(claims, key, hot_rows).filter("_dup")
    return matched.select(*[net_claim().alias(c) if c == "net_claim" else F.col(c) for c in columns])


def quality_report(claims: DataFrame, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> DataFrame:
    """Thirteen rows (rule, violations), zeros included.

    ``duplicate_policy_id`` counts key groups (NULL one group), the others rows.
    The twelve row rules are one global aggregate; the duplicate groups are a
    second aggregate over a scan of ``policy_id`` alone, which shuffles two
    columns per partial row instead of carrying twelve rule counts through
    the grouping by policy.
    """
    return report_rows(claims.agg(*rule_measures(allowed)), claims, allowed)


def rule_measures(allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> list[Column]:
    """Violations of each row rule, as aggregates that :func:`report_rows` turns into rows."""
    return [F.count_if(test).alias(f"rule_{name}") for name, test in row_rules(allowed)]


def report_rows(counts: DataFrame, claims: DataFrame, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> DataFrame:
    """The quality report from a row of :func:`rule_measures`; repeated policies are counted in ``claims``."""
    rules = row_rules(allowed)
    stacked = counts.select(*[F.col(f"rule_{n}").cast("bigint").alias(n) for n, _ in rules]).unpivot([], [n for n, _ in rules], "rule", "violations")
    dup = duplicate_keys(claims).agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(DUPLICATE_RULE).alias("rule"), "violations"
    )
    return stacked.unionByName(dup)


def nulls_report(claims: DataFrame, columns: Sequence[str] = presets.REQUIRED_COLUMNS) -> DataFrame:
    """(rule, violations) with rule = 'null_<column>' for each required column."""
    counts = claims.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    return counts.unpivot([], [F.col(f"null_{c}").cast("bigint") for c in columns], "rule", "violations")


def _rule_names(
    claims: DataFrame, allowed: Sequence[str], with_duplicates: bool, hot_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, Column]:
    """Claims with an array column of the names of the rules each row breaks."""
    rules = row_rules(allowed)
    df = _flag_duplicates(claims, hot_rows=hot_rows) if with_duplicates else claims
    names = [F.when(pred, F.lit(name)) for name, pred in rules]
    if with_duplicates:
        names.insert(6, F.when(F.col("_dup"), F.lit(DUPLICATE_RULE)))
    return df, F.filter(F.array(*names), lambda x: x.isNotNull())


def violation_rows(
    claims: DataFrame, allowed: Sequence[str] = presets.ALLOWED_STATUSES, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """One row per (rule, claims row) violation, every rule including duplicate_policy_id."""
    df, names = _rule_names(claims, allowed, with_duplicates=True, hot_rows=hot_rows)
    return df.select(
        F.explode(names).alias("rule"),
        "claim_id",
        "policy_id",
        "policy_type",
        "claim_amount",
        "recovery_amount",
        "premium",
        "claim_status",
        "reported_net_claim",
        net_claim().alias("net_claim"),
    )


def issue_samples(
    claims: DataFrame,
    n: int = presets.PREVIEW_ROWS,
    allowed: Sequence[str] = presets.ALLOWED_STATUSES,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Up to ``n`` violating rows per rule, those with the smallest claim_id.

    The per-rule limit is planned as a partial top-n in every task before the
    shuffle, so a rule broken by most rows still moves only n rows per task.
    """
    df, names = _rule_names(claims, allowed, with_duplicates=True, hot_rows=hot_rows)
    exploded = df.select(F.explode(names).alias("rule"), *[c for c in ISSUE_COLUMNS if c != "net_claim"])
    w = Window.partitionBy("rule").orderBy(F.col("claim_id").asc())
    return (
        exploded.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .select("rule", *[net_claim().alias(c) if c == "net_claim" else F.col(c) for c in ISSUE_COLUMNS])
    )


def violations_by_type(claims: DataFrame, key: str = "policy_type") -> DataFrame:
    """Per policy type and row rule (zeros included): claim_rows of the type and violations.

    The status rule here fails only non-NULL statuses outside the default domain.
    """
    rules = row_rules(presets.ALLOWED_STATUSES)
    per_type = claims.groupBy(key).agg(
        F.count(F.lit(1)).alias("claim_rows"), *[F.count_if(pred).alias(name) for name, pred in rules]
    )
    return per_type.unpivot(
        [key, "claim_rows"], [F.col(n).cast("bigint") for n, _ in rules], "rule", "violations"
    ).select(key, "rule", F.col("claim_rows").cast("bigint"), "violations")


def repeated_deliveries(claims: DataFrame, key: str = "claim_id") -> DataFrame:
    """Claim ids delivered more than once, with the number of copies received."""
    return (
        claims.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(key, F.col("copies").cast("bigint"))
    )


def late_arrivals_by_type(claims: DataFrame, lateness_days: int = 7, key: str = "policy_type") -> DataFrame:
    """Per policy type: rows, rows without a report time, rows loaded more than ``lateness_days`` late, late share.

    ``late_share`` is late rows over rows with a report time (NULL when there are none).
    """
    reported, loaded = F.col("reported_at"), F.col("loaded_at")
    late = loaded > reported + F.make_dt_interval(F.lit(lateness_days))
    agg = claims.groupBy(key).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(reported.isNull()).alias("missing_report_time"),
        F.count_if(late).alias("late_rows"),
        F.count(reported).alias("_timed"),
    )
    return agg.select(
        key,
        F.col("claim_rows").cast("bigint"),
        F.col("missing_report_time").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.when(F.col("_timed") > 0, F.col("late_rows") / F.col("_timed")).alias("late_share"),
    )


def holder_key(name: str | Column = "customer_name") -> Column:
    """A key under which spellings of one holder meet.

    Blanks are trimmed and runs of blanks collapsed; the ICU collation
    ``UNICODE_CI`` then compares case-insensitively and treats composed and
    decomposed Unicode forms as equal, so grouping needs no Python.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.collate(F.regexp_replace(F.trim(c), r"\s+", " "), "UNICODE_CI")


def holder_name_variants(claims: DataFrame, name: str = "customer_name") -> DataFrame:
    """Holders written in more than one way: the first spelling in binary order, spellings and rows.

    One row per holder key with two or more exact spellings: holder (the
    smallest spelling), spellings (distinct exact spellings), claim_rows
    and policies (distinct non-NULL policy ids).  NULL names are left out.
    """
    # Exact (name, policy) pairs first: a cheap binary aggregate that shrinks
    # the rows before the collation key, which costs more per value, is built.
    pairs = (
        claims.filter(F.col(name).isNotNull())
        .groupBy(F.col(name).alias("_name"), "policy_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_holder = pairs.groupBy(holder_key("_name").alias("_holder")).agg(
        F.min("_name").alias("holder"),
        F.count_distinct("_name").alias("spellings"),
        F.sum("_rows").alias("claim_rows"),
        F.count_distinct("policy_id").alias("policies"),
    )
    return per_holder.filter(F.col("spellings") > 1).select(
        F.col("holder").cast("string").alias("holder"),
        F.col("spellings").cast("bigint"),
        F.col("claim_rows").cast("bigint"),
        F.col("policies").cast("bigint"),
    )
