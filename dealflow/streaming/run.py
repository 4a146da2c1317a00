"""Run the change-feed streams from the command line.

    python -m dealflow.streaming.run counts --feed /landing/deal_changes --output /warehouse/crm/change_counts \\
        --checkpoint /checkpoints/change_counts [--every "5 minutes"]

    python -m dealflow.streaming.run state --feed /landing/deal_changes --output /warehouse/crm/live \\
        --checkpoint /checkpoints/live --extracts /data/crm --refresh bookings scores marts [--every "15 minutes"]

``counts`` maintains change counts per day and change type.  ``state`` merges
the feed into the current-deals table under ``<output>/state`` and, after
every micro-batch, refreshes the chosen outputs: daily bookings
(``<output>/bookings``), open-deal scores (``<output>/scores``) and the four
marts (``<output>/marts``), using the reps, accounts and products of the
``--extracts`` folder.  Without ``--every`` the stream processes the files
present and stops; with it, it keeps running on that interval.  Restarting
with the same checkpoint folder resumes where the stream stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dealflow.functions.rules import DEFAULT_AS_OF
from dealflow.operators import changes, enrich, staging
from dealflow.plans.model import CrmModel
from dealflow.sources.storage import join_path
from dealflow.sources.versioned import DealStateStore, VersionedTable
from dealflow.streaming import feeds


def _state_steps(spark: SparkSession, args) -> list:
    steps = []
    model = CrmModel.from_folder(spark, args.extracts, as_of=args.as_of) if args.extracts else None
    if "bookings" in args.refresh:
        bookings = VersionedTable(spark, join_path(args.output, "bookings"))
        steps.append(lambda change: bookings.write(changes.daily_bookings(change.current), change.version))
    if model is not None and "scores" in args.refresh:
        from dealflow.plans.refresh import ScoreRefresh

        small = model.broadcastable

        def enrich_state(state):
            staged = staging.stage_opportunities(changes.as_opportunities(state))
            return enrich.enrich_deals(staged, model.stg_sales_teams, model.stg_accounts, model.stg_products, model.as_of, model.rules, small)

        steps.append(ScoreRefresh(spark, join_path(args.output, "scores"), enrich_state, small["products"], model.rules))
    if model is not None and "marts" in args.refresh:
        from dealflow.plans.refresh import MartRefresh

        steps.append(
            MartRefresh(
                spark,
                join_path(args.output, "marts"),
                model.stg_sales_teams,
                model.stg_accounts,
                model.stg_products,
                model.as_of,
                model.rules,
                model.broadcastable,
            )
        )
    return steps


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a change-feed stream.")
    parser.add_argument("job", choices=["counts", "state"])
    parser.add_argument("--feed", required=True, help="folder the change-feed Parquet files arrive in")
    parser.add_argument("--files", default=None, help="file-name pattern inside the feed folder")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True, help="stream progress folder (shared storage on a cluster)")
    parser.add_argument("--extracts", default=None, help="folder with reps, accounts and products")
    parser.add_argument("--refresh", nargs="*", default=["bookings"], choices=["bookings", "scores", "marts"])
    parser.add_argument("--as-of", default=str(DEFAULT_AS_OF))
    parser.add_argument("--every", default=None, help='processing interval, e.g. "5 minutes"; omit to stop when caught up')
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--state-buckets", type=int, default=64, help="hash buckets of the deal-state table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dealflow-{args.job}").getOrCreate()
    stream = feeds.read_change_stream(spark, args.feed, args.files, args.max_files)
    available_now = args.every is None
    if args.job == "counts":
        query = feeds.run_change_counts(
            stream, VersionedTable(spark, args.output), args.checkpoint, available_now=available_now, processing_time=args.every
        )
    else:
        store = DealStateStore(spark, join_path(args.output, "state"), buckets=args.state_buckets)
        query = feeds.maintain_deal_state(
            stream, store, args.checkpoint, _state_steps(spark, args), available_now=available_now, processing_time=args.every
        )
    if not available_now:
        query.awaitTermination()


if __name__ == "__main__":
    main()
