"""Secret scans with a randomness test battery, in Spark's own functions.

Three patterns find secrets by their form.  Keys without a known form are found
by being random: every long run of letters and digits is tested for uniform use
of its encoding's alphabet (chi-squared), for the number of runs above and below
the alphabet's middle, and for serial correlation.  Ordinary names, paths and
numbers fail these tests.  How surely a test can tell depends on the length, so
runs are judged within length classes: the Benjamini-Hochberg procedure bounds
the share of random strings among those dismissed as ordinary.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import pi, sqrt
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table, saved

#: Kind, pattern, the group whose length counts, and its least length.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Runs that may be keys of another form, and their least length.
RANDOM, CANDIDATE, LEAST = "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 24
#: Encodings by the characters a run uses; the first that fits is inferred.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Bound on the share of random strings among the runs dismissed in a length class.
FALSE_DISMISSALS = 0.1
#: P-values are counted in this many bins a factor of ten, down to 10**-P_DECADES.
BINS_A_DECADE, P_DECADES = 20, 12
MASK = "[secret]"
SPAN = "struct<start:int,end:int,kind:string,found:string,counted:int,first:int>"
#: Values that are summed as one block where running totals are taken.
BLOCK = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _before(values: Column, merge: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each of the BIGINT ``values``, all earlier ones merged, from 0.

    Blocks of values are merged once and their running totals taken the same way, so
    a value costs at most a block and not all earlier values.
    """
    merged = lambda array, at, size: F.aggregate(F.slice(array, (at + 1).cast("int"), size.cast("int")), F.lit(0).cast("long"), merge)
    if not levels:
        return _let(values, lambda v: F.transform(v, lambda _, i: merged(v, F.lit(0), i)))

    def each(v: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda b: merged(v, b * BLOCK, F.lit(BLOCK)))
        start = lambda i: F.floor(i / BLOCK).cast("int")
        return _let(_before(sums, merge, levels - 1), lambda totals: F.transform(v, lambda _, i: merge(F.get(totals, start(i)), merged(v, start(i) * BLOCK, i % BLOCK))))

    return _let(values, each)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches whose group is long enough; start and end in code points, ``first`` in bytes."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # Code points and bytes are summed together, as the upper and lower half of one number.
    packed = lambda points, size: points.cast("long") * (1 << 32) + size
    gap = F.transform(gaps, lambda g: packed(F.length(g), F.octet_length(g)))
    zipped = F.filter(F.arrays_zip(found.alias("found"), gap.alias("gap"), counted.alias("counted")), lambda m: m["found"].isNotNull())

    def place(each: Column) -> Column:
        used = F.transform(each, lambda m: m["gap"] + packed(F.length(m["found"]), F.length(m["found"])))

        def span(m: Column, before: Column) -> Column:
            at = m["gap"] + before
            start = F.shiftright(at, 32).cast("int")
            end = start + F.length(m["found"])
            return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m["found"].alias("found"), F.length(m["counted"]).alias("counted"), (at % (1 << 32)).cast("int").alias("first"))

        return F.filter(F.zip_with(each, _before(used, lambda a, b: a + b), span), lambda s: s["counted"] >= least)

    return F.when(F.size(found) > 0, _let(zipped, place)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def _meets(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with one of ``others``, which are in order and apart.

    The last one that starts before the span's end is found by bisection.
    """

    def halve(acc: Column, _: Column) -> Column:
        middle = F.floor((acc["low"] + acc["high"] + 1) / 2).cast("int")
        before = F.when(middle > acc["low"], F.get(others, middle - 1)["start"] < span["end"]).otherwise(False)
        return F.struct(F.when(before, middle).otherwise(acc["low"]).alias("low"), F.when(before | (middle == acc["low"]), acc["high"]).otherwise(middle - 1).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(others) + 1)).cast("int"))
    found = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halve, lambda acc: acc["low"])
    return (F.size(others) > 0) & F.coalesce(F.get(others, found - 1)["end"] > span["start"], F.lit(False))


def _normal_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (logistic approximation)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(sqrt(8 / pi) * z + 0.07056 * z * z * z))


def _alphabet(run: Column) -> Column:
    """The letters of the encoding that ``run`` is inferred to be in."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(run.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    return alphabet


def randomness(run: Column, alphabet: Column) -> Column:
    """P-value of the battery if ``run`` were random letters of ``alphabet``: three tests, corrected for their number."""
    size, n = F.length(alphabet).cast("double"), F.length(run).cast("double")
    used = lambda letter: F.length(run) - F.length(F.replace(run, letter, F.lit("")))
    squares = F.aggregate(F.transform(F.split(alphabet, ""), lambda letter: F.pow(used(letter).cast("double"), 2.0)), F.lit(0.0), lambda acc, x: acc + x)
    uniform = _normal_tail((squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n))

    middle, spread = (size - 1) / 2, (size * size - 1) / 12
    offsets = F.transform(F.split(run, ""), lambda c: F.instr(alphabet, c) - 1 - middle)

    def pair(acc: Column, x: Column) -> Column:
        """Counts changes between the alphabet's halves and sums the products of neighbours."""
        turned = F.when((acc["last"] > 0) != (x > 0), 1.0).otherwise(0.0)
        turns, product = acc["turns"] + turned, acc["product"] + acc["last"] * x
        first = acc["last"].isNull()
        return F.struct(x.alias("last"), F.when(first, 0.0).otherwise(turns).alias("turns"), F.when(first, 0.0).otherwise(product).alias("product"))

    def judge(acc: Column) -> Column:
        runs = 2 * _normal_tail(F.abs(acc["turns"] - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
        serial = 2 * _normal_tail(F.abs(acc["product"]) / (spread * F.sqrt(n - 1)))
        return F.least(runs, serial)

    zero = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("product"))
    return F.least(F.lit(1.0), 3 * F.least(uniform, F.aggregate(offsets, zero, pair, judge)))


def _length_class(length: Column) -> Column:
    return F.floor(F.log2(length)).cast("int")


def _scanned(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base`` spans and tested ``_runs`` outside them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mixed = lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
    kinds = F.struct(*[_spans(text, *kind).alias(kind[0]) for kind in KINDS])
    docs = docs.withColumns({"_kinds": kinds, "_runs": F.filter(_spans(text, RANDOM, CANDIDATE, 0, LEAST), mixed)})
    outside = lambda found: F.filter("_runs", lambda s: ~reduce(or_, [_meets(s, found[kind]) for kind, *_ in KINDS]))
    docs = docs.withColumn("_runs", F.when(F.size("_runs") > 0, _let(F.col("_kinds"), outside)).otherwise(F.col("_runs")))
    docs = docs.withColumn("_base", F.concat(*[F.col(f"_kinds.{kind}") for kind, *_ in KINDS])).drop("_kinds")
    # The alphabet is stored with the run, so the tests don't infer it again for every letter.
    known = F.transform("_runs", lambda s: F.struct(s.alias("span"), _alphabet(s["found"]).alias("alphabet")))
    place = lambda s: [s["span"][name].alias(name) for name in ("start", "end", "kind", "counted", "first")]
    tested = F.transform(known, lambda s: F.struct(*place(s), randomness(s["span"]["found"], s["alphabet"]).alias("p")))
    return docs.withColumn("_runs", tested)


def dismissal_levels(runs: DataFrame, share: float = FALSE_DISMISSALS) -> dict[int, float]:
    """Highest p-value that is dismissed as not random, by length class.

    ``runs`` has a row (length, p) for each tested run.  P-values are counted in
    bins, so the counts that reach the driver don't grow with the runs.
    """
    bins = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * BINS_A_DECADE), F.lit(BINS_A_DECADE * P_DECADES)).cast("int")
    counts = runs.groupBy(_length_class(F.col("length")).alias("size"), bins.alias("bin")).count().collect()
    levels = {}
    for size in {row["size"] for row in counts}:
        own = {row.bin: row["count"] for row in counts if row["size"] == size}
        total, below = sum(own.values()), 0
        for b in sorted(own, reverse=True):
            below += own[b]
            highest = 10 ** (-b / BINS_A_DECADE)
            if highest <= share * below / total:
                levels[size] = highest
    return levels


def _spans_with_random(levels: dict[int, float]) -> Column:
    """All spans by start, then kind as listed; of the tested runs those not dismissed."""
    level = lambda s: F.coalesce(*[F.when(_length_class(s["counted"]) == size, F.lit(p)) for size, p in levels.items()], F.lit(0.0))
    place = {kind: i for i, (kind, *_) in enumerate(KINDS)} | {RANDOM: len(KINDS)}
    order = lambda s: F.coalesce(*[F.when(s["kind"] == kind, F.lit(i)) for kind, i in place.items()])
    shape = lambda s: F.struct(s["start"].alias("start"), order(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"), s["first"].alias("first"))
    return F.array_sort(F.concat(F.transform("_base", shape), F.transform(F.filter("_runs", lambda s: s["p"] > level(s)), shape)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _levels_of(found: DataFrame) -> dict[int, float]:
    runs = found.select(F.explode("_runs").alias("run")).select(F.col("run.counted").alias("length"), F.col("run.p").alias("p"))
    return dismissal_levels(runs)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text).

    n_assign, n_access and n_hex count the spans found by pattern, base_sha256
    is the digest of their list, and ``spans`` lists these and the random runs as
    kind:start:end in code points, end exclusive.  A NULL or empty text has none.
    Repeated rows get equal results.
    """
    found = saved(_scanned(docs.select("doc_id", "text")).drop("text"), "secrets")
    every = _spans_with_random(_levels_of(found))
    kinds = F.transform("_base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS]
    base = F.filter("_every", lambda s: s["kind"] != RANDOM)
    return found.withColumn("_every", every).select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("_every")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; nothing else changes."""
    found = _scanned(docs)
    every = _spans_with_random(_levels_of(found.select("_runs")))

    # Pieces are cut from the text's bytes; by code points every cut would start from the text's beginning.
    # Each ends with the mask; a secret that overlaps one before it adds none.
    last = lambda s: (s["first"] + s["end"] - s["start"]).cast("long")

    def cut(whole: Column) -> Column:
        piece = lambda at, to: F.substring(whole["bytes"], (at + 1).cast("int"), (to - at).cast("int")).cast("string")
        apart = lambda s, at: F.when(s["first"] >= at, F.concat(piece(at, s["first"]), F.lit(mask))).otherwise("")
        pieces = F.zip_with(whole["spans"], _before(F.transform(whole["spans"], last), lambda a, b: F.greatest(a, b)), apart)
        return F.concat(F.array_join(pieces, ""), piece(F.array_max(F.transform(whole["spans"], last)), F.length(whole["bytes"])))

    masked = _let(F.struct(F.col("text").cast("string").cast("binary").alias("bytes"), F.col("_every").alias("spans")), cut)
    return found.withColumn("_every", every).withColumn("text", F.when(F.size("_every") > 0, masked).otherwise(F.col("text"))).drop("_base", "_runs", "_every")


def secrets_table(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return secret_spans(read_table(spark, root, "documents"))
