"""Claims arriving as a stream of Parquet files.

Claim files land in a folder in arrival (``loaded_at``) order; Spark's file
source picks them up oldest first, a bounded number per micro-batch.  Every
job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off, and every output is exactly-once:

- appends go through Spark's Parquet sink, whose commit log never lists a
  batch twice;
- per-batch partial results are written to a folder named by the batch id
  in ``overwrite`` mode, so a batch replayed after a failure replaces its
  own earlier attempt;
- running totals live in Spark's state store, checkpointed with the offsets.

The jobs run with ``availableNow``: they process everything present, in
as many micro-batches as the trigger limits allow, and stop.  Scheduled
repeatedly (or with a processing-time trigger) they keep results current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossrun import presets
from lossrun.functions.claims import net_claim, with_scores
from lossrun.operators import joins, quality
from lossrun.sources.tables import CLAIMS_SCHEMA, ClaimTables

DEFAULT_LATENESS = "7 days"


def claims_source(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of claim rows from the Parquet files landing in ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(CLAIMS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _await(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"Streaming query {q.name or q.id} failed: {q.exception()}")


def _append(df: DataFrame, output_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(output_dir)
    )


# Scored claims ------------------------------------------------------------


def run_scored(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Append every arriving claim with net_claim and the three labels to ``output_dir``."""
    _await(_append(with_scores(stream), output_dir, checkpoint_dir, "scored_claims"))


# Enriched claims ----------------------------------------------------------


def run_enriched(stream: DataFrame, lookups: ClaimTables, output_dir: str, checkpoint_dir: str) -> None:
    """Append every arriving claim, enriched with rates, handlers and statuses, to ``output_dir``.

    The lookups are static tables joined to each micro-batch (stream-static
    left joins), broadcast after their size is checked.
    """
    enriched = joins.enrich(
        stream, lookups.rates, lookups.handlers, lookups.statuses, lookups.handler_key, lookups.status_key
    )
    _await(_append(enriched, output_dir, checkpoint_dir, "enriched_claims"))


# Quality counts -----------------------------------------------------------


def _partial_quality(batch: DataFrame, allowed: Sequence[str]) -> DataFrame:
    rules = quality.row_rules(allowed)
    return batch.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_rows"), *[F.count_if(pred).alias(name) for name, pred in rules]
    )


def run_quality_counts(
    stream: DataFrame,
    checkpoint_root: str,
    allowed: Sequence[str] = presets.ALLOWED_STATUSES,
) -> None:
    """Keep the quality rule counts of every arriving claim under ``checkpoint_root``.

    Progress (offsets and commits) goes to ``checkpoint_root/progress``; each
    micro-batch's rule counts per policy_id go to
    ``checkpoint_root/counts/batch=<id>``.  Pre-aggregating per policy keeps
    the counts small, and a replayed batch overwrites its own folder, so no
    batch is ever counted twice.
    """
    allowed = list(allowed)
    counts_dir = f"{checkpoint_root}/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _partial_quality(batch, allowed).write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    q = (
        stream.writeStream.queryName("quality_counts")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint_root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    _await(q)


def read_quality_counts(spark: SparkSession, checkpoint_root: str, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> DataFrame:
    """The thirteen (rule, violations) counts over every batch processed so far."""
    rules = [name for name, _ in quality.row_rules(allowed)]
    partials = spark.read.parquet(f"{checkpoint_root}/counts")
    totals = partials.agg(*[F.sum(n).alias(n) for n in rules])
    stacked = totals.unpivot([], [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in rules], "rule", "violations")
    dup = (
        partials.groupBy("policy_id")
        .agg(F.sum("claim_rows").alias("claim_rows"))
        .filter(F.col("claim_rows") > 1)
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        .select(F.lit(quality.DUPLICATE_RULE).alias("rule"), "violations")
    )
    return stacked.unionByName(dup)


# Daily totals -------------------------------------------------------------


def is_late(lateness: str = DEFAULT_LATENESS):
    """TRUE for rows with no report time or loaded more than ``lateness`` after it."""
    reported = F.col("reported_at")
    return reported.isNull() | (F.col("loaded_at") > reported + F.expr(f"INTERVAL {lateness}"))


def report_date():
    """The UTC calendar date of reported_at, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col("reported_at")) / F.lit(86_400_000_000)).cast("int"))


def run_daily_totals(
    stream: DataFrame,
    totals_dir: str,
    late_dir: str,
    checkpoint_root: str,
    lateness: str = DEFAULT_LATENESS,
) -> None:
    """Keep per (report date, policy type) totals of on-time rows; append late rows to ``late_dir``.

    Lateness is judged per row (report time missing, or loaded more than
    ``lateness`` after it), so the split never depends on batching.  The
    totals are a stateful streaming aggregate whose state holds one row per
    date and type; each batch adds the complete totals as one file under
    ``totals_dir``, so readers see either the old totals or the new ones.
    ``totals_dir`` belongs to this checkpoint: a new one needs a new folder.
    """
    late = stream.filter(is_late(lateness))
    on_time = stream.filter(~is_late(lateness))
    totals = on_time.groupBy(report_date().alias("report_date"), F.col("policy_type")).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.sum(net_claim()).alias("total_net_claim"),
    )

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{totals_dir}/batch={batch_id}")

    q_totals = (
        totals.writeStream.queryName("daily_totals")
        .outputMode("complete")
        .foreachBatch(replace_totals)
        .option("checkpointLocation", f"{checkpoint_root}/totals")
        .trigger(availableNow=True)
        .start()
    )
    q_late = _append(late, late_dir, f"{checkpoint_root}/late", "late_rows")
    _await(q_totals, q_late)


DAILY_TOTALS_SCHEMA = (
    "report_date DATE, policy_type STRING, claim_rows BIGINT, total_claim_amount DOUBLE, total_net_claim DOUBLE"
)


def read_daily_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The current daily totals: those of the newest batch."""
    totals = spark.read.schema(f"{DAILY_TOTALS_SCHEMA}, batch BIGINT").parquet(totals_dir)
    newest = totals.agg(F.max("batch")).first()[0]
    return totals.filter(F.col("batch") == F.lit(newest)).drop("batch")


def read_late_rows(spark: SparkSession, late_dir: str) -> DataFrame:
    """Every row set aside as late so far, with the claims schema (committed files only)."""
    return spark.read.schema(CLAIMS_SCHEMA).parquet(late_dir)
