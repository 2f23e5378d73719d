"""Words that differ by one letter, found by asymmetric q-chunks.

One word of a pair is cut into two disjoint chunks; a single edit leaves one of them
whole.  That chunk stands in the other word too, at the same place or shifted by the
difference of the lengths, which is at most one.  So the other word's positional
grams are joined with the chunks at these shifts, and every pair found is verified.
Common chunks would bring many words together, so the chunk that holds the edit is
cut in two once more, and the half without the edit has to agree as well.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table, saved

#: Runs of Latin letters, the least length of a word in code points, and how often it must occur.
LETTERS, LEAST_LETTERS, LEAST_COUNT = "[A-Za-zÀ-ÿ]+", 7, 2
#: A word is a variant of a neighbour that is at least this many times as frequent.
TIMES_AS_FREQUENT = 10
#: Words of at least this many letters are compared by bisection.
LONG_WORD = 64


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for the runs of letters in ``docs`` (text), A-Z as a-z, that are long and frequent enough."""
    text = F.translate(F.col("text").cast("string"), ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).filter((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))


def _keys(word: Column, length: Column, shift: int) -> Column:
    """What is left of ``word`` beside each quarter that may hold the edit.

    The quarters are those of a word of ``length``; ``shift`` is how many letters
    more ``word`` has, which push what follows the edit to the right.
    """
    half = F.floor(length / 2)
    bounds = [F.lit(0), F.floor(half / 2), half, F.floor((half + length) / 2), length]
    keys = []
    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
        after = F.substr(word, (end + 1 + shift).cast("int"))
        keys.append(F.xxhash64(F.lit(i), length, F.left(word, start.cast("int")), after))
    return F.explode(F.array(*keys))


def _one_edit(word: Column, near: Column) -> Column:
    """Whether one edit turns ``word`` into ``near``, which is as long or one longer.

    Spark's edit distance takes a time that grows with the square of the length, so
    for long words the first difference is found by bisection and the rest compared.
    """
    length = F.length(word)

    def halve(acc: Column, _: Column) -> Column:
        middle = F.ceil((acc["low"] + acc["high"]) / 2).cast("int")
        same = F.left(word, middle) == F.left(near, middle)
        return F.struct(F.when(same, middle).otherwise(acc["low"]).alias("low"), F.when(same, acc["high"]).otherwise(middle - 1).alias("high"))

    start = F.struct(F.lit(0).alias("low"), length.alias("high"))
    shared = F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(length + 1)).cast("int")), start, halve, lambda acc: acc["low"])
    rest = F.substr(word, shared + 1 + (length == F.length(near)).cast("int")) == F.substr(near, shared + 2)
    return F.when(length < LONG_WORD, F.levenshtein(word, near, 1) == 1).otherwise((word != near) & rest)


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that one inserted, deleted or replaced code point turns into each other.

    Returns (word, n, near, near_n), each pair once, the shorter or smaller word first.
    """
    length = F.length("word")
    chunks = words.select("word", "n", length.alias("size"), _keys(F.col("word"), length, 0).alias("key"))
    longer = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), length.alias("near_size"), _keys(F.col("word"), length - 1, 1).alias("key"))
    equal = chunks.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"), "key")
    grams = longer.unionByName(equal)
    candidate = (F.col("near_size") > F.col("size")) | (F.col("near") > F.col("word"))
    return chunks.join(grams, "key").filter(candidate & _one_edit(F.col("word"), F.col("near"))).select("word", "n", "near", "near_n").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that starts at each word of ``forms`` (word, form).

    Every step doubles the part of a chain that is known, and forms grow at least
    tenfold in frequency, so a few steps reach every end.
    """
    known = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = known.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        known = saved(known.join(ahead, F.col("root") == F.col("_word"), "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        if known.filter("moved").isEmpty():
            return known.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Form and root of every word of ``words`` (word, n); words are distinct.

    Two words are near if they differ by one inserted, deleted or replaced code
    point.  ``form`` is the near word of largest n, of equal ones the first by code
    points, if it is ten times as frequent; otherwise it is NULL.  ``root`` is where
    following forms ends, ``n_near`` the number of near words, ``form_n`` the form's n.
    """
    words = saved(words.select("word", "n").filter("word IS NOT NULL"), "words")
    pairs = near_pairs(words)
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", -F.col("best.order"))
    frequent = F.col("form_n") >= TIMES_AS_FREQUENT * F.col("n")
    judged = saved(
        judged.select("word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n")),
        "forms",
    )
    ends = roots(judged.filter("form IS NOT NULL"))
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_table(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of the whole ``documents`` table."""
    return spelling_variants(word_counts(read_table(spark, root, "documents")))
