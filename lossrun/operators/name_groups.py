"""Groups of names that differ by typing errors.

Leaving out one character of a name gives a pattern.  Two names that differ in one
replaced character share the pattern that lacks it, at the same place; a name that lacks
one character of another is itself a pattern of that one.  So names that match meet
by equal patterns: no pair has to be compared, and a word that many names share
brings none of them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.operators.common import attach_key_summary, computed_once
from lossrun.operators.components import components

#: Names with fewer characters match no other.
LEAST_CHARACTERS = 12


def one_edit_links(names: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Links (a, b) between ids of ``names`` (id, name), which are distinct.

    Every link joins two names that one inserted, deleted or replaced character turns into
    each other, and any two such names are connected, directly or through others that share
    their pattern.  A pattern's names are few: one for each character that may be added to it.
    """
    long = names.filter(F.char_length("name") >= least_characters)
    pattern = lambda i: F.when(i == 0, F.col("name")).otherwise(F.concat(F.left(F.col("name"), i - 1), F.substr(F.col("name"), i + 1)))
    lacking = F.transform(F.sequence(F.lit(0), F.char_length("name")), lambda i: F.struct(i.alias("place"), F.xxhash64(F.lit(0), pattern(i)).alias("x"), F.xxhash64(F.lit(1), pattern(i)).alias("y")))
    met = long.select("id", F.explode(lacking).alias("p")).groupBy("p.x", "p.y").agg(F.sort_array(F.collect_list(F.struct("p.place", "id"))).alias("m")).filter(F.size("m") > 1)
    # A name that is the pattern itself (place 0) comes first and matches all others; without it, names match at equal places.
    each = met.select(F.col("m")[0].alias("first"), F.explode(F.arrays_zip(F.slice("m", F.lit(1), F.size("m") - 1).alias("one"), F.slice("m", F.lit(2), F.size("m") - 1).alias("next"))).alias("pair"))
    whole = F.col("first.place") == 0
    linked = each.filter(whole | (F.col("pair.one.place") == F.col("pair.next.place")))
    return linked.select(F.col("pair.next.id").alias("a"), F.when(whole, F.col("first.id")).otherwise(F.col("pair.one.id")).alias("b")).distinct()


def name_groups(names: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Every distinct name of ``names`` (name, claims) with the group of names connected by single typing errors.

    Repeated names add up; rows without a name are left out.  ``group_name`` is the name with
    the most claims, of equal ones the first by code points; ``group_names`` and ``group_claims``
    count the group's names and claims.  A name without a match is a group of its own.
    """
    counted = names.filter("name != ''").groupBy("name").agg(F.sum("claims").alias("claims"))
    counted = computed_once(counted.select(F.unhex(F.md5("name")).alias("id"), "name", "claims"), "names")
    found = components(one_edit_links(counted, least_characters)).withColumnRenamed("node", "id")
    members = computed_once(counted.join(found, "id", "left"), "members")
    groups = members.filter("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(-F.col("claims"), "name"))["name"].alias("group_name"), F.count("*").alias("group_names"), F.sum("claims").alias("group_claims")
    )
    return attach_key_summary(members, computed_once(groups, "groups"), "component", "group_names").select(
        "name",
        "claims",
        F.coalesce("group_name", "name").alias("group_name"),
        F.coalesce("group_names", F.lit(1)).cast("long").alias("group_names"),
        F.coalesce("group_claims", "claims").alias("group_claims"),
    )
