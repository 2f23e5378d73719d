"""Document shards by balanced label propagation.

Every document starts in a shard picked by a hash.  In each round, linked
documents that have no place yet ask together for the shard where most of them
are, among those with room for all of them, and a shard takes as many as it has
room for.  Rounds go on until no documents are left that fit a shard.  At last,
unlinked documents move from overfull shards to others until all sizes differ by
one at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table, saved
from lossrun.operators.common import attach_key_summary

SHARDS = 16
#: Rows that one task numbers.
ROWS_A_TASK = 500_000


def _numbered(df: DataFrame, part: str, rank: str, rows: int, order: tuple[str, ...] = ("doc_id", "text_crc32", "size"), weight: str = "_one") -> DataFrame:
    """Number the rows of each ``part`` from 0, lower ``rank`` (from 0) first; a row takes up ``weight`` numbers.

    Parts are divided by a hash, so that no task sorts a whole part; the sizes
    of the divisions give each one's first number.
    """
    cuts = rows // ROWS_A_TASK + 1
    df = df.withColumn("_one", F.lit(1)).withColumn("_cut", F.col(rank) * cuts + F.pmod(F.xxhash64(order[0]), F.lit(cuts)))
    sizes = df.groupBy(F.col(part).alias("_part"), F.col("_cut").alias("_own")).agg(F.sum(weight).alias("_sum"))
    before = Window.partitionBy("_part").orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_part", "_own", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_first"))
    place = F.sum(weight).over(Window.partitionBy(part, "_cut").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    joined = df.withColumn("_place", place).join(first, (F.col(part) == F.col("_part")) & (F.col("_cut") == F.col("_own")))
    return joined.withColumn("number", F.col("_place") - F.col(weight) + F.col("_first")).drop("_one", "_cut", "_part", "_own", "_first", "_place")


def _sizes(state: DataFrame, shards: int) -> list[int]:
    found = {row.shard: row["count"] for row in state.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _by_shard(column: str, values: list[int]):
    """The value that belongs to the shard in ``column``."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(column) + 1).cast("long")


def _spread(groups: list[Row], room: list[int]) -> list[tuple[str, int, int, int, int]]:
    """Places for groups that fit no shard whole, each in the roomiest shards; lowers ``room``.

    Returns (group, home, low, high, shard): the shard of those rows of a group
    that started in ``home`` and are numbered from ``low`` to below ``high`` there.
    """
    spans = []
    for group in groups:
        shard = room.index(max(room))
        for vote in group.votes:
            low = 0
            while low < vote["count"]:
                if not room[shard]:
                    shard = room.index(max(room))
                high = min(vote["count"], low + room[shard])
                spans.append((group.group, -vote.last, low, high, shard))
                room[shard] -= high - low
                low = high
    return spans


def _wish(room: list[int]) -> Column:
    """The shard that holds most of a group, of those with room for all of it; else the roomiest, if it has."""
    free = F.array(*map(F.lit, room))
    own = F.filter("votes", lambda vote: F.element_at(free, F.lit(1) - vote["last"]) >= F.col("count"))
    other = F.when(F.col("count") <= max(room), F.lit(room.index(max(room))))
    return F.coalesce(-F.get(own, F.lit(0))["last"], other).cast("int")


def _group_places(linked: DataFrame, quota: list[int], rows: int) -> tuple[DataFrame, list[tuple[str, int, int, int, int]]]:
    """Places for the groups of ``linked`` (group, home): (group, count, shard) of whole ones, spans of the others.

    Whatever has no place yet fits into the free room taken together.  So fewer
    groups than there are shards can be larger than the largest room, and these
    few are placed on the driver.
    """
    votes = linked.groupBy("group", "home").count()
    ranked = F.sort_array(F.collect_list(F.struct("count", (-F.col("home")).alias("last"))), asc=False)
    asking = saved(votes.groupBy("group").agg(F.sum("count").alias("count"), ranked.alias("votes")), "groups")
    room, whole = list(quota), []
    spans = _spread(asking.filter(F.col("count") > max(quota)).orderBy(F.desc("count"), "group").collect(), room)
    asking = asking.filter(F.col("count") <= max(quota))
    while True:
        asked = asking.withColumn("goal", _wish(room))
        # Large groups first, since small ones find room later too.
        asked = asked.withColumn("_rank", F.lit(63) - F.floor(F.log2("count")))
        numbered = _numbered(asked.filter("goal IS NOT NULL"), "goal", "_rank", rows, ("group",), "count")
        taken = F.when(F.col("number") + F.col("count") <= _by_shard("goal", room), F.col("goal"))
        unfit = asked.filter("goal IS NULL").select("group", "count", "votes", F.col("goal").alias("shard"))
        asked = saved(numbered.select("group", "count", "votes", taken.alias("shard")).unionByName(unfit), "asked")
        sums = {row.shard: row.rows for row in asked.groupBy("shard").agg(F.sum("count").alias("rows")).collect()}
        left = sums.pop(None, 0)
        room = [r - sums.get(s, 0) for s, r in enumerate(room)]
        whole.append(asked.filter("shard IS NOT NULL").select("group", "count", "shard"))
        asking = asked.filter("shard IS NULL").drop("shard")
        # The first group that asks for a shard always fits, so a round without moves had none that fits.
        if not left or not sums:
            break
    if left:
        spans += _spread(asking.orderBy(F.desc("count"), "group").collect(), room)
    return saved(reduce(DataFrame.unionByName, whole), "whole"), spans


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put each row of ``docs`` (doc_id, text) into a shard, copies of a text together where they fit.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    ("rows": the shards' row counts differ by one at most), shard, slot (the
    row's place in its shard, from 0) and grown_shard (NULL under this law).
    Documents with equal texts are linked; they are parted only if no shard has
    room for all of them, and then fill as few shards as they can.  A NULL text has size 1, no checksum
    of its own but that of the empty text, and no links.  Repeated rows are rows.
    """
    text = F.col("text").cast("string")
    state = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("group"),
    ).withColumn("home", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(shards)).cast("int"))
    state = saved(state, "documents")
    copies = saved(state.groupBy("group").count().filter("count > 1 AND group IS NOT NULL"), "copies")
    linked = attach_key_summary(state, copies, "group", "count").withColumn("group", F.when(F.col("count") > 1, F.col("group"))).drop("count")
    state = saved(linked, "linked")
    rows = state.count()
    quota = [rows // shards + (s < rows % shards) for s in range(shards)]

    whole, spans = _group_places(state.filter("group IS NOT NULL"), quota, rows)
    parted = F.coalesce(F.col("group").isin(sorted({span[0] for span in spans})), F.lit(False))
    kept = attach_key_summary(state.filter(~parted), whole, "group", "count").withColumn("shard", F.coalesce("shard", "home")).drop("count", "home")
    if spans:
        here = state.filter(parted).withColumn("_here", F.concat_ws(":", "group", "home")).withColumn("_rank", F.lit(0))
        places = F.broadcast(docs.sparkSession.createDataFrame(spans, "_group string, _home int, low long, high long, shard int"))
        inside = (F.col("group") == F.col("_group")) & (F.col("home") == F.col("_home")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
        kept = kept.unionByName(_numbered(here, "_here", "_rank", rows).join(places, inside).select(kept.columns))
    state = saved(kept, "state")

    placed = saved(_numbered(state.withColumn("_rank", F.col("group").isNull().cast("int")), "shard", "_rank", rows), "placed")
    sizes = _sizes(placed, shards)
    stay = placed.filter(F.col("number") < _by_shard("shard", quota)).select("doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot"))
    extra = placed.filter(F.col("number") >= _by_shard("shard", quota)).drop("number").withColumn("_all", F.lit(0)).withColumn("_rank", F.lit(0))
    # The n-th surplus row takes the n-th free slot, counted over the shards in order.
    free, bounds = 0, []
    for s in range(shards):
        gap = max(0, quota[s] - sizes[s])
        bounds.append((free, free + gap, s, sizes[s]))
        free += gap
    inside = [(F.col("number") >= low) & (F.col("number") < high) for low, high, *_ in bounds]
    goal = F.coalesce(*[F.when(test, F.lit(s)) for test, (_, _, s, _) in zip(inside, bounds, strict=True)])
    slot = F.coalesce(*[F.when(test, F.col("number") - low + size) for test, (low, _, _, size) in zip(inside, bounds, strict=True)])
    moved = _numbered(extra, "_all", "_rank", rows).select("doc_id", "size", "text_crc32", goal.alias("shard"), slot.alias("slot"))
    return stay.unionByName(moved).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shards_table(spark: SparkSession, root: str) -> DataFrame:
    """Shards of the whole ``documents`` table."""
    return balanced_shards(read_table(spark, root, "documents"))
