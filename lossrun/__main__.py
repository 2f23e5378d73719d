"""Run the claims job from the command line.

    python -m lossrun ROOT [--stages basic,quality,export] [--output DIR]
                           [--allowed Approved,Pending,Rejected] [--persist]
                           [--handler-key policy_type] [--status-key claim_status]
                           [--rates-table policy_rates] [--handlers-table claim_handlers]
                           [--statuses-table claim_statuses]

ROOT holds claims.parquet and the three lookup tables.  The job conforms
the lookups, checks join keys, runs the chosen stages and prints one row
per output with its row count.
"""

from __future__ import annotations

import argparse

from lossrun import presets
from lossrun.operators.quality import parse_allowed
from lossrun.plans.pipeline import STAGES, run_summary
from lossrun.session import build_session
from lossrun.sources.tables import HANDLERS, RATES, STATUSES


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lossrun", description="Run the claims analytics job.")
    parser.add_argument("root", help="folder holding claims.parquet and the lookup tables")
    parser.add_argument("--stages", default=",".join(STAGES), help="comma-separated stages to run")
    parser.add_argument("--output", default=None, help="export folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--allowed", default=None, help="comma-separated allowed claim statuses")
    parser.add_argument("--persist", action="store_true", help="cache claims for the run instead of re-reading them per output")
    parser.add_argument("--handler-key", default=presets.HANDLER_JOIN_KEY, help="join key of the handler lookup")
    parser.add_argument("--status-key", default=presets.STATUS_JOIN_KEY, help="join key of the status lookup")
    parser.add_argument("--rates-table", default=RATES, help="name of the rates table under ROOT")
    parser.add_argument("--handlers-table", default=HANDLERS, help="name of the handlers table under ROOT")
    parser.add_argument("--statuses-table", default=STATUSES, help="name of the statuses table under ROOT")
    parser.add_argument("--concurrent-jobs", type=int, default=4, help="outputs computed at the same time")
    args = parser.parse_args(argv)
    spark = build_session()
    stages = [s.strip() for s in args.stages.split(",") if s.strip()]
    report = run_summary(
        spark,
        args.root,
        stages,
        args.output,
        parse_allowed(args.allowed),
        args.persist,
        args.handler_key,
        args.status_key,
        (args.rates_table, args.handlers_table, args.statuses_table),
        args.concurrent_jobs,
    )
    report.show(len(STAGES) * 6, truncate=False)


if __name__ == "__main__":
    main()
