"""Bring lookup tables to canonical column names.

Source systems name lookup columns differently (``Rate`` or ``rate``,
``HandlerName`` or ``handler``...).  Each canonical column is taken from the
first alias present, trying exact names in order and then the same names
ignoring case; two case-insensitive matches for one alias is an error.
Renaming is positional (``toDF``), so columns whose names differ only in case
never become ambiguous under Spark's case-insensitive resolution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun import presets


class SchemaError(ValueError):
    """A required column is missing, or an alias matches ambiguously."""


def resolve_column(columns: Sequence[str], aliases: Sequence[str], table: str = "table") -> int | None:
    """Index of the column that supplies a canonical name, or None when no alias is present."""
    for alias in aliases:
        if alias in columns:
            return list(columns).index(alias)
    for alias in aliases:
        hits = [i for i, c in enumerate(columns) if c.lower() == alias.lower()]
        if len(hits) > 1:
            raise SchemaError(
                f"Column name {alias!r} matches {[columns[i] for i in hits]} ignoring case in {table}: {list(columns)}"
            )
        if hits:
            return hits[0]
    return None


def _pick(df: DataFrame, wanted: dict[str, int | None], types: dict[str, str]) -> DataFrame:
    """Rename by position and keep the canonical columns, NULL-typed where absent."""
    names = [f"_src_{i}" for i in range(len(df.columns))]
    for canonical, idx in wanted.items():
        if idx is not None:
            names[idx] = canonical
    renamed = df.toDF(*names)
    out = []
    for canonical, idx in wanted.items():
        c = F.col(canonical) if idx is not None else F.lit(None)
        out.append(c.cast(types[canonical]).alias(canonical))
    return renamed.select(*out)


def require_column(df: DataFrame, name: str, table: str) -> None:
    """Fail, listing the table's columns, when ``name`` is not one of them (exact, then ignoring case)."""
    if resolve_column(df.columns, [name], table) is None:
        raise SchemaError(f"Join key {name!r} not found in {table} columns: {df.columns}")


def conform_rates(rates: DataFrame, table: str = "policy_rates") -> DataFrame:
    """policy_type and rate_factor; fails when no rate column exists."""
    cols = rates.columns
    key = resolve_column(cols, ["policy_type"], table)
    if key is None:
        raise SchemaError(f"Join key 'policy_type' not found in {table} columns: {cols}")
    rate = resolve_column(cols, presets.RATE_ALIASES, table)
    if rate is None:
        raise SchemaError(f"Rate column not found in {table} columns: {cols}")
    return _pick(rates, {"policy_type": key, "rate_factor": rate}, {"policy_type": "string", "rate_factor": "double"})


def conform_handlers(
    handlers: DataFrame, key: str = presets.HANDLER_JOIN_KEY, table: str = "claim_handlers"
) -> DataFrame:
    """The join key and handler_name (a NULL string when no handler column exists)."""
    cols = handlers.columns
    k = resolve_column(cols, [key], table)
    if k is None:
        raise SchemaError(f"Join key {key!r} not found in {table} columns: {cols}")
    name = resolve_column(cols, presets.HANDLER_ALIASES, table)
    if name == k:
        name = None
    return _pick(handlers, {key: k, "handler_name": name}, {key: "string", "handler_name": "string"})


def conform_status(
    statuses: DataFrame, key: str = presets.STATUS_JOIN_KEY, table: str = "claim_statuses"
) -> DataFrame:
    """policy_type, claim_status, status_description and amount.

    The configured key is looked up under its own name and its aliases, all of
    them exactly before any ignoring case; the other canonical columns come from their alias lists and
    are NULL when absent.
    """
    cols = statuses.columns
    found: dict[str, int | None] = {}
    for canonical in ("policy_type", "claim_status"):
        found[canonical] = resolve_column(cols, [canonical, *presets.STATUS_KEY_ALIASES.get(canonical, ())], table)
    if key not in found:
        found[key] = resolve_column(cols, [key, *presets.STATUS_KEY_ALIASES.get(key, ())], table)
    if found[key] is None:
        raise SchemaError(f"Join key {key!r} not found in {table} columns: {cols}")
    found["status_description"] = resolve_column(cols, presets.DESCRIPTION_ALIASES, table)
    found["amount"] = resolve_column(cols, presets.AMOUNT_ALIASES, table)
    used: set[int] = set()
    for name, idx in list(found.items()):
        if idx is not None and idx in used:
            found[name] = None
        elif idx is not None:
            used.add(idx)
    types = {name: "string" for name in found}
    types["amount"] = "double"
    return _pick(statuses, found, types)
