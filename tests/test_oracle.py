"""Every job with a SQL statement of its result agrees with DuckDB on the raw tables."""

import pytest

from lossrun.plans import banding, basic, joins, pipeline, profile, quality, windows
from tests.helpers import duckdb_rows, same_rows

CASES = [
    (basic.net_claims, basic.NET_CLAIM_SQL),
    (basic.net_by_type, basic.NET_BY_TYPE_SQL),
    (basic.summary_by_type_sql, basic.SUMMARY_BY_TYPE_SQL),
    (basic.total_premium, basic.TOTAL_PREMIUM_SQL),
    (basic.type_summary, basic.TYPE_SUMMARY_SQL),
    (basic.band_mix_by_type, basic.BAND_MIX_BY_TYPE_SQL),
    (basic.unrated_claims, basic.UNRATED_CLAIMS_SQL),
    (basic.handler_workload, basic.HANDLER_WORKLOAD_SQL),
    (basic.status_pivot, basic.STATUS_PIVOT_SQL),
    (basic.claims_status_pivot, basic.CLAIMS_STATUS_PIVOT_SQL),
    (basic.preview, basic.PREVIEW_SQL),
    (banding.category, banding.CLAIM_CATEGORY_SQL),
    (banding.risk, banding.RISK_SCORE_SQL),
    (banding.status, banding.POLICY_STATUS_SQL),
    (banding.scored, banding.CLAIMS_SCORED_SQL),
    (quality.report, quality.QUALITY_REPORT_SQL),
    (quality.nulls, quality.NULLS_REPORT_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (quality.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    (quality.negative_claims, quality.NEGATIVE_CLAIM_SQL),
    (quality.negative_recoveries, quality.NEGATIVE_RECOVERY_SQL),
    (quality.invalid_premiums, quality.INVALID_PREMIUM_SQL),
    (quality.recovery_exceeds_claim, quality.RECOVERY_EXCEEDS_SQL),
    (quality.net_mismatches, quality.NET_MISMATCH_SQL),
    (quality.status_domain, quality.STATUS_DOMAIN_SQL),
    (quality.invalid_rows, quality.INVALID_ROWS_SQL),
    (quality.violation_rows, quality.VIOLATION_ROWS_SQL),
    (quality.samples, quality.SAMPLES_SQL),
    (quality.by_type, quality.BY_TYPE_SQL),
    (profile.row_count, profile.ROW_COUNT_SQL),
    (profile.schema, profile.SCHEMA_SQL),
    (profile.null_counts, profile.NULLS_SQL),
    (profile.distinct_counts, profile.DISTINCT_SQL),
    (profile.column_profile, profile.COLUMN_PROFILE_SQL),
    (profile.exact_quartiles, profile.EXACT_QUARTILES_SQL),
    (profile.top_values, profile.TOP_VALUES_SQL),
    (joins.rates, joins.CONFORM_RATES_SQL),
    (joins.handlers, joins.CONFORM_HANDLERS_SQL),
    (joins.statuses, joins.CONFORM_STATUS_SQL),
    (joins.load_counts, joins.LOAD_TABLES_SQL),
    (joins.inner, joins.JOIN_INNER_SQL),
    (joins.left, joins.JOIN_LEFT_SQL),
    (joins.multi, joins.JOIN_MULTI_SQL),
    (joins.enriched, joins.ENRICH_SQL),
    (joins.self_join, joins.SELF_JOIN_SQL),
    (joins.self_pair_counts, joins.SELF_PAIR_COUNTS_SQL),
    (joins.summary, joins.SUMMARY_JOIN_SQL),
    (joins.counts, joins.JOIN_COUNTS_SQL),
    (windows.row_number, windows.ROW_NUMBER_SQL),
    (windows.rank, windows.RANK_SQL),
    (windows.dense_rank, windows.DENSE_RANK_SQL),
    (windows.lag, windows.LAG_SQL),
    (windows.lead, windows.LEAD_SQL),
    (windows.running_sum, windows.RUNNING_SUM_SQL),
    (windows.partition_sum, windows.PARTITION_SUM_SQL),
    (windows.average, windows.AVG_SQL),
    (windows.diff_from_average, windows.DIFF_FROM_AVG_SQL),
    (windows.combined, windows.COMBINED_SQL),
    (windows.window_metrics, windows.WINDOW_METRICS_SQL),
    (windows.top_claims, windows.TOP_CLAIMS_SQL),
    (pipeline.run_summary, pipeline.RUN_SUMMARY_SQL),
    (quality.repeated_deliveries, quality.REPEATED_DELIVERIES_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (basic.policy_concentration, basic.POLICY_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j, _ in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    df = job(spark, root)
    cols, want = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert same_rows(df.collect(), want)
