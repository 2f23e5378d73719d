"""The whole claims job: load, conform, derive, run the chosen stages, report.

Lookups are conformed and every join key checked before any stage runs, so
a misconfigured run stops before it computes or writes anything.  The fact
table with its derived ``net_claim`` is one frame shared by all stages; no stage feeds another, except that export writes the enriched
claims and the status pivot.  The report has one row per stage output with
the output's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lossrun import presets
from lossrun.functions.claims import net_claim, with_net_claim, with_scores
from lossrun.operators import joins, pivot, profiling, quality
from lossrun.operators.common import computed_once
from lossrun.plans import banding, basic, profile
from lossrun.plans import joins as join_plans
from lossrun.plans import quality as quality_plans
from lossrun.plans import windows as window_plans
from lossrun.session import work_folder
from lossrun.sources import export
from lossrun.sources.tables import HANDLERS, RATES, STATUSES, ClaimTables, load_tables

STAGES = ("basic", "window", "udf", "quality", "profile", "joins", "pivot", "export")
# Submission order of the stages' outputs when they run concurrently: the
# longest outputs (writes and fan-out joins) start first, so they do not
# trail at the end of the run.
SUBMIT_FIRST = ("export", "joins", "window", "udf", "quality", "profile", "pivot", "basic")


def claims_measures(claims: DataFrame, allowed: Sequence[str] = presets.ALLOWED_STATUSES) -> tuple[DataFrame, DataFrame]:
    """Measures per policy type and over all claims, from one scan.

    Every output that only sums or counts rows is a selection from these few rows.
    ``claims`` carries ``net_claim``.
    """
    totals = [F.sum(net_claim()).alias("total_net_claim"), F.count(F.lit(1)).alias("claim_rows"), F.sum(F.col("premium").cast("double")).alias("total_premium")]
    measures = [*totals, *quality.rule_measures(allowed), *profiling.null_measures(claims.columns), *profiling.numeric_measures(profiling.numeric_columns(claims))]
    both = computed_once(claims.rollup("policy_type").agg(F.grouping_id().alias("level"), *measures), "claims-measures")
    # Without rows there is no row of totals either.
    overall = both.filter("level = 1") if not both.isEmpty() else claims.agg(*measures)
    return both.filter("level = 0"), overall


def _once(make: Callable[[], tuple[DataFrame, DataFrame]]) -> Callable[[], tuple[DataFrame, DataFrame]]:
    """``make``, run by the first of the concurrent jobs that asks for it."""
    lock, made = Lock(), []

    def get() -> tuple[DataFrame, DataFrame]:
        with lock:
            if not made:
                made.append(make())
        return made[0]

    return get


def stage_jobs(
    spark: SparkSession,
    tables: ClaimTables,
    stages: Sequence[str] = STAGES,
    output_root: str | None = None,
    allowed: Sequence[str] = presets.ALLOWED_STATUSES,
    sample_rows: int = presets.PREVIEW_ROWS,
    top_n: int = presets.TOP_VALUE_COUNT,
) -> list[tuple[str, str, Callable[[], DataFrame]]]:
    """(stage, output name, job) for every output of the chosen stages.

    Each job builds its output when called; export jobs write their folder
    and return the rows read back.  ``tables.claims`` should already carry
    ``net_claim``.  Unknown stage names fail here, before any job runs.
    """
    unknown = [s for s in stages if s not in STAGES]
    if unknown:
        raise ValueError(f"Unknown stages {unknown}; choose from {list(STAGES)}")
    base = tables.claims
    chosen = set(stages)

    def enriched() -> DataFrame:
        return joins.enrich(base, tables.rates, tables.handlers, tables.statuses, tables.handler_key, tables.status_key)

    def status_table() -> DataFrame:
        return pivot.status_pivot(tables.statuses, tables.status_key)

    def root() -> str:
        return output_root or work_folder(spark, "exports", "claims_job")

    measures = _once(lambda: claims_measures(base, allowed))
    by_type, overall = lambda: measures()[0], lambda: measures()[1]

    catalog = {
        "basic": [
            ("agg_net_by_type", lambda: by_type().select("policy_type", "total_net_claim")),
            ("agg_sql_by_type", lambda: by_type().select("policy_type", "total_net_claim", F.col("claim_rows").alias("total_policies"))),
            ("agg_total_premium", lambda: overall().select("total_premium")),
        ],
        "window": [("claim_window_metrics", lambda: window_plans.window_metrics_of(base))],
        "udf": [("claims_scored", lambda: with_scores(base))],
        "quality": [
            ("dq_report", lambda: quality.report_rows(overall(), base, allowed)),
            ("dq_samples", lambda: quality.issue_samples(base, sample_rows, allowed)),
        ],
        "profile": [
            ("profile_row_count", lambda: overall().select(F.col("claim_rows").alias("row_count"))),
            ("profile_schema", lambda: profiling.schema_rows(base)),
            ("profile_nulls", lambda: profiling.null_rows(overall(), base.columns)),
            ("profile_distinct", lambda: profiling.distinct_counts(base)),
            ("profile_numeric", lambda: profiling.numeric_rows(overall(), profiling.numeric_columns(base))),
            ("profile_top_values", lambda: profiling.top_values(base, n=top_n)),
        ],
        "joins": [("join_enrich", enriched)],
        "pivot": [("pivot_status", status_table)],
        "export": [
            ("export_enriched_claims", lambda: export.export_enriched(spark, enriched(), root())),
            ("export_status_pivot", lambda: export.export_pivot(spark, status_table(), root())),
        ],
    }
    return [(stage, name, job) for stage in STAGES if stage in chosen for name, job in catalog[stage]]


def _count_computed(df: DataFrame) -> int:
    """Rows of ``df``, counted while every column of every row is computed."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return seen.get["rows"]


def run_tables(
    spark: SparkSession,
    tables: ClaimTables,
    stages: Sequence[str] = STAGES,
    output_root: str | None = None,
    allowed: Sequence[str] = presets.ALLOWED_STATUSES,
    persist_claims: bool = False,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Run the chosen stages over conformed tables; one row per output with its row count.

    ``net_claim`` is derived once and the resulting frame is shared by every
    stage.  With ``persist_claims`` it is also kept in executor memory and
    disk for the duration of the run, so the source is scanned once; without
    it every output re-reads only the columns it needs, which is cheaper
    when the fact table is far larger than the cluster's storage for cache.
    Outputs are independent, so up to ``concurrent_jobs`` of them are
    submitted at once and the scheduler overlaps their stages.
    """
    base = with_net_claim(tables.claims)
    jobs = stage_jobs(spark, tables._replace(claims=base), stages, output_root, allowed)
    if persist_claims:
        # Fill the cache with one scan before the concurrent jobs read it.
        base.persist(StorageLevel.MEMORY_AND_DISK).count()
    try:
        order = sorted(range(len(jobs)), key=lambda k: SUBMIT_FIRST.index(jobs[k][0]))
        with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
            futures = {k: pool.submit(lambda job=jobs[k]: _count_computed(job[2]())) for k in order}
            counts = [futures[k].result() for k in range(len(jobs))]
    finally:
        if persist_claims:
            base.unpersist()
    rows = [(stage, name, n) for (stage, name, _), n in zip(jobs, counts)]
    return spark.createDataFrame(rows, "stage STRING, output STRING, row_count BIGINT")


def run_summary(
    spark: SparkSession,
    root: str,
    stages: Sequence[str] = STAGES,
    output_root: str | None = None,
    allowed: Sequence[str] = presets.ALLOWED_STATUSES,
    persist_claims: bool = False,
    handler_key: str = presets.HANDLER_JOIN_KEY,
    status_key: str = presets.STATUS_JOIN_KEY,
    lookup_names: tuple[str, str, str] = (RATES, HANDLERS, STATUSES),
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Read the tables under ``root``, run the chosen stages and report each output's row count.

    ``handler_key`` and ``status_key`` name the join keys of the handler and
    status lookups; ``lookup_names`` the rate, handler and status tables.
    """
    tables = load_tables(spark, root, handler_key, status_key, lookup_names)
    return run_tables(spark, tables, stages, output_root, allowed, persist_claims, concurrent_jobs)


#: Approximate columns, which can differ between runs and so have no magnitude.
APPROXIMATE = {("profile_numeric", name) for name in ("p25", "p50", "p75")}


def column_totals(df: DataFrame, output: str) -> DataFrame:
    """Rows, non-NULL values and sum of absolute values of each column, in one aggregate."""
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    totals = []
    for i, field in enumerate(df.schema.fields):
        exact = isinstance(field.dataType, NumericType) and (output, field.name) not in APPROXIMATE
        magnitude = F.sum(F.abs(F.col(f"c{i}").cast("double"))) if exact else F.lit(None).cast("double")
        totals.append(F.struct(F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"), F.count(f"c{i}").alias("filled"), magnitude.alias("magnitude")))
    return numbered.agg(F.array(*totals).alias("totals")).select(F.lit(output).alias("output"), F.inline("totals"))


def control_totals(spark: SparkSession, root: str, output_root: str | None = None, concurrent_jobs: int = 4) -> DataFrame:
    """Run the whole claims job, save each output as OUTPUT/<name> and return control totals of every saved column.

    Lookups and join keys are checked first, so a faulty source saves nothing.
    A rerun replaces the saved tables.  Two runs over equal data give equal
    totals, whatever the order of their rows.
    """
    tables = load_tables(spark, root)
    tables = tables._replace(claims=with_net_claim(tables.claims))
    outputs = {name: job for _, name, job in stage_jobs(spark, tables, [stage for stage in STAGES if stage != "export"])}
    folder = output_root or work_folder(spark, "exports", "claims_outputs")

    def save(name: str) -> DataFrame:
        export.write_parquet(outputs[name](), export.export_path(folder, name))
        return column_totals(spark.read.parquet(export.export_path(folder, name)), name)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        return reduce(DataFrame.unionByName, pool.map(save, outputs))


def _count(stage: str, output: str, sql: str) -> str:
    return f"SELECT '{stage}' AS stage, '{output}' AS output, COUNT(*) AS row_count FROM ({sql}) q"


RUN_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        _count("basic", "agg_net_by_type", basic.NET_BY_TYPE_SQL),
        _count("basic", "agg_sql_by_type", basic.SUMMARY_BY_TYPE_SQL),
        _count("basic", "agg_total_premium", basic.TOTAL_PREMIUM_SQL),
        _count("window", "claim_window_metrics", window_plans.WINDOW_METRICS_SQL),
        _count("udf", "claims_scored", banding.CLAIMS_SCORED_SQL),
        _count("quality", "dq_report", quality_plans.QUALITY_REPORT_SQL),
        _count("quality", "dq_samples", quality_plans.SAMPLES_SQL),
        _count("profile", "profile_row_count", profile.ROW_COUNT_SQL),
        _count("profile", "profile_schema", profile.SCHEMA_SQL),
        _count("profile", "profile_nulls", profile.NULLS_SQL),
        _count("profile", "profile_distinct", profile.DISTINCT_SQL),
        _count(
            "profile",
            "profile_numeric",
            f"SELECT * FROM ({profile.SCHEMA_SQL}) s WHERE data_type IN ('bigint', 'double')",
        ),
        _count("profile", "profile_top_values", profile.TOP_VALUES_SQL),
        _count("joins", "join_enrich", join_plans.ENRICH_SQL),
        _count("pivot", "pivot_status", basic.STATUS_PIVOT_SQL),
        _count("export", "export_enriched_claims", join_plans.ENRICH_SQL),
        _count("export", "export_status_pivot", basic.STATUS_PIVOT_SQL),
    ]
)
