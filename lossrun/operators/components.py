"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.operators.common import HOT_KEY_ROWS, MAX_BROADCAST_ROWS, attach_key_summary, computed_once


def _tied(links: DataFrame, low: DataFrame, limits: tuple[int, int]) -> DataFrame:
    """Each link (a, b) with ``low``, the smallest neighbour of a; nodes with very many links are split."""
    return attach_key_summary(links, computed_once(low, "lowest"), "a", "n", max_broadcast_rows=limits[0], hot_rows=limits[1])


def components(links: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Nodes may be of any type with an order; links with a NULL end or equal ends are
    ignored.  Each step ties the larger neighbours of a node to its smallest one, then the
    smaller ones, until every component is a star.  The number of steps grows with the
    logarithm of the longest path.  No task receives all links of a node that has more
    than ``hot_rows``: these are matched by broadcast, see ``attach_key_summary``.
    """
    limits = (max_broadcast_rows, hot_rows)
    links = computed_once(links.select("a", "b").filter("a != b"), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
        larger = _tied(both.filter("b > a"), low, limits)
        down = computed_once(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = down.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        smaller = _tied(down, low, limits)
        rest = smaller.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = computed_once(rest.union(low.select("a", "low")).distinct(), "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
