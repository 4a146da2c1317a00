"""Named jobs over one folder of CRM extracts.

Each function takes ``(spark, root)`` where ``root`` is the folder holding
the extract tables, builds the job with the default run date (2026-01-01)
and business rules, and returns the result as a lazy DataFrame.  These are
the entry points a scheduler or notebook calls; the operators they compose
live in ``dealflow.operators``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.rules import DEFAULT_AS_OF
from dealflow.operators import changes, cohorts, enrich, funnel, hierarchy, intervals, names, patterns, quality, reconcile, reports, reps, scoring, staging, survival, territories
from dealflow.plans import build
from dealflow.plans.model import CrmModel
from dealflow.sources import sinks
from dealflow.sources.extracts import CrmExtracts
from dealflow.sources.published import publication_report, publish
from dealflow.sources.published import publish_marts as publish_all
from dealflow.sources.storage import checkpoint_root, cut_lineage, join_path, run_concurrently
from dealflow.sources.versioned import DealStateStore, VersionedTable
from dealflow.streaming import feeds
from dealflow.streaming.feeds import stream_folders
from dealflow.streaming.stalled import StallWatch


def _model(spark: SparkSession, root: str) -> CrmModel:
    return CrmModel.from_folder(spark, root, as_of=DEFAULT_AS_OF)


def _raw(spark: SparkSession, root: str) -> CrmExtracts:
    return CrmExtracts(spark, root)


# ---------------------------------------------------------------- staging


def clean_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_opportunities(_raw(spark, root).opportunities)


def deal_outcome_flags(spark: SparkSession, root: str) -> DataFrame:
    return staging.deal_outcome_flags(_raw(spark, root).opportunities)


def days_to_close(spark: SparkSession, root: str) -> DataFrame:
    return staging.days_to_close(_raw(spark, root).opportunities)


def stage_order(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order(_raw(spark, root).opportunities)


def stage_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_opportunities(_raw(spark, root).opportunities)


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_accounts(_raw(spark, root).accounts)


def account_size_tier(spark: SparkSession, root: str) -> DataFrame:
    return staging.account_size_tier(_raw(spark, root).accounts)


def account_revenue_tier(spark: SparkSession, root: str) -> DataFrame:
    return staging.account_revenue_tier(_raw(spark, root).accounts)


def revenue_tier_scaled(spark: SparkSession, root: str) -> DataFrame:
    return staging.revenue_tier_scaled(_raw(spark, root).accounts, revenue_unit=1_000_000.0)


def stage_accounts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_accounts(_raw(spark, root).accounts)


def clean_sales_teams(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_sales_teams(_raw(spark, root).sales_teams)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_products(_raw(spark, root).products)


# ---------------------------------------------------------------- enrichment


def join_dimensions(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return enrich.join_dimensions(m.stg_opportunities, m.stg_sales_teams, m.stg_accounts, m.stg_products, m.rules)


def open_deal_aging(spark: SparkSession, root: str) -> DataFrame:
    return enrich.open_deal_aging(_model(spark, root).stg_opportunities, DEFAULT_AS_OF)


def cohort_months(spark: SparkSession, root: str) -> DataFrame:
    return enrich.cohort_months(_model(spark, root).stg_opportunities)


def enrich_deals(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).int_deals_enriched


def stage_reach_flags(spark: SparkSession, root: str) -> DataFrame:
    return enrich.stage_reach_flags(_model(spark, root).int_deals_enriched)


def deal_age_bucket(spark: SparkSession, root: str) -> DataFrame:
    return enrich.deal_age_bucket(_model(spark, root).stg_opportunities)


def stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).int_stage_transitions


# ---------------------------------------------------------------- funnel


def funnel_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_stage_counts(_model(spark, root).int_stage_transitions)


def funnel_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_conversion_rates(_model(spark, root).int_stage_transitions)


def funnel_velocity_revenue(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_velocity_revenue(_model(spark, root).int_stage_transitions)


def funnel_leaks(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_leaks(_model(spark, root).int_stage_transitions)


def funnel_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The funnel mart, stored as ``mart_funnel_analysis``."""
    return _published(spark, "mart_funnel_analysis", funnel.funnel_analysis(_model(spark, root).int_stage_transitions))


def win_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    return funnel.win_rate_by_age(_model(spark, root).int_stage_transitions)


def deal_survival_by_age(spark: SparkSession, root: str) -> DataFrame:
    return survival.deal_survival_by_age(_model(spark, root).int_deals_enriched)


def monthly_win_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Expected wins and revenue of the open deals per office, for each of the next twelve months."""
    deals = _model(spark, root).int_deals_enriched
    return survival.monthly_win_outlook(deals, cut_lineage(survival.deal_survival_by_age(deals)), DEFAULT_AS_OF)


def losing_deal_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The combinations of rep, account and product traits whose deals are lost most."""
    return patterns.losing_deal_patterns(_model(spark, root).int_deals_enriched)


def win_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How far each segment's historical win rate can be trusted."""
    return intervals.win_rate_intervals(_model(spark, root).int_deals_enriched)


def win_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return funnel.win_rate_by_segment(_model(spark, root).int_deals_enriched, "sector")


def segment_funnel_cube(spark: SparkSession, root: str) -> DataFrame:
    return funnel.segment_funnel_cube(_model(spark, root).int_stage_transitions)


# ---------------------------------------------------------------- reps


def _reps(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reps.rep_stats(m.int_deals_enriched, m.as_of, m.rules)


def rep_tenure(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reps.rep_tenure(m.int_deals_enriched, m.as_of, m.rules)


def rep_stats(spark: SparkSession, root: str) -> DataFrame:
    return _reps(spark, root)


def region_avg_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reps.region_avg_revenue(_reps(spark, root))


def territory_quality_index(spark: SparkSession, root: str) -> DataFrame:
    return reps.territory_quality_index(_reps(spark, root))


def rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    return reps.rank_in_region(_reps(spark, root))


def global_rank_raw(spark: SparkSession, root: str) -> DataFrame:
    return reps.global_rank_raw(_reps(spark, root))


def territory_adjusted_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reps.territory_adjusted_revenue(_reps(spark, root))


def global_rank_normalized(spark: SparkSession, root: str) -> DataFrame:
    return reps.global_rank_normalized(reps.territory_adjusted_revenue(_reps(spark, root)))


def rep_performance(spark: SparkSession, root: str) -> DataFrame:
    """The rep mart, stored as ``mart_rep_performance``."""
    m = _model(spark, root)
    return _published(spark, "mart_rep_performance", reps.rep_performance(m.int_deals_enriched, m.as_of, m.rules))


def rep_adjusted_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reps.rep_adjusted_revenue(_reps(spark, root))


def manager_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reps.manager_rollup(_model(spark, root).int_deals_enriched)


def even_out_territories(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts should pass from reps with rich books to reps with poor ones in the same office."""
    m = _model(spark, root)
    return territories.even_out_territories(m.int_deals_enriched, m.stg_sales_teams)


# ---------------------------------------------------------------- scoring


def _scoring_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, bool]:
    m = _model(spark, root)
    return m.int_deals_enriched, m.broadcastable["products"]


def historical_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return scoring.historical_win_rates(_model(spark, root).int_deals_enriched)


def open_deals_with_history(spark: SparkSession, root: str) -> DataFrame:
    return scoring.open_deals_with_history(*_scoring_inputs(spark, root))


def stage_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.stage_score(_model(spark, root).int_deals_enriched)


def recency_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.recency_score(_model(spark, root).int_deals_enriched)


def account_quality_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.account_quality_score(_model(spark, root).int_deals_enriched)


def historical_win_rate_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.historical_win_rate_score(*_scoring_inputs(spark, root))


def deal_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.deal_score(*_scoring_inputs(spark, root))


def deal_tier(spark: SparkSession, root: str) -> DataFrame:
    return scoring.deal_tier(*_scoring_inputs(spark, root))


def deal_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The scoring mart, stored as ``mart_deal_scoring``; returned best first."""
    mart = scoring.deal_scoring(*_scoring_inputs(spark, root), ordered=False)
    return _published(spark, "mart_deal_scoring", mart, [F.col("deal_score").desc()])


def top_open_deals_per_rep(spark: SparkSession, root: str) -> DataFrame:
    return scoring.top_open_deals_per_rep(scoring.deal_scoring(*_scoring_inputs(spark, root), ordered=False))


def expected_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return scoring.expected_revenue_forecast(*_scoring_inputs(spark, root))


# ---------------------------------------------------------------- cohorts


def attach_rep_tenure(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).deals_with_tenure


def cohort_metrics(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_metrics(_model(spark, root).cohort_counts)


def cohort_maturity(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.cohort_maturity(_model(spark, root).cohort_counts)


def rolling_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.rolling_win_rate(cohorts.cohort_metrics(_model(spark, root).cohort_counts))


def rolling_win_rate_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.rolling_win_rate_calendar(_model(spark, root).int_deals_enriched)


def cohort_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The cohort mart, stored as ``mart_cohort_analysis``; returned by month, tier and series."""
    mart = cohorts.cohort_analysis(_model(spark, root).cohort_counts, ordered=False)
    order = [F.col(c).asc_nulls_last() for c in ("engage_cohort_month", "account_size_tier", "product_series")]
    return _published(spark, "mart_cohort_analysis", mart, order)


def tenure_win_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.tenure_win_rate_trend(_model(spark, root).cohort_counts)


# ---------------------------------------------------------------- reports


def monthly_bookings(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_bookings(_model(spark, root).int_deals_enriched)


def stale_deal_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.stale_deal_report(_model(spark, root).int_deals_enriched)


def series_sales_cycle(spark: SparkSession, root: str) -> DataFrame:
    return reports.series_sales_cycle(_model(spark, root).int_deals_enriched)


def approx_distinct_accounts_per_rep(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_accounts_per_rep(_model(spark, root).stg_opportunities)


def deal_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.deal_value_quantiles(_model(spark, root).int_deals_enriched)


def account_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_concentration(_model(spark, root).stg_opportunities)


# ---------------------------------------------------------------- quality


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, root).accounts, "account")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_model(spark, root).stg_opportunities, "opportunity_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    from dealflow.functions.rules import ACCEPTED_STAGES

    return quality.check_accepted_values(_model(spark, root).stg_opportunities, "deal_stage", ACCEPTED_STAGES)


def check_won_value_positive(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_won_value_positive(_model(spark, root).stg_opportunities)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return quality.referential_integrity_report(m.stg_opportunities, m.stg_sales_teams, m.stg_accounts, m.stg_products)


def repair_deal_names(spark: SparkSession, root: str) -> DataFrame:
    """The name that was meant for each one that matches no dimension row; stores the deals with these names as ``deals_repaired``."""
    m = _model(spark, root)
    dimensions = {"sales_agent": m.stg_sales_teams, "account": m.stg_accounts, "product": m.stg_products}
    parts = [rows.select(F.lit(name).alias("dimension"), F.col(name).alias("name")) for name, rows in dimensions.items()]
    missing = quality.referential_integrity_report(m.stg_opportunities, *dimensions.values())
    matches = cut_lineage(names.match_names(missing, parts[0].union(parts[1]).union(parts[2])))
    _published(spark, "deals_repaired", names.repaired_deals(m.stg_opportunities, matches))
    return matches


def dedupe_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_opportunities(_raw(spark, root).opportunities)


def quarantine_bad_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw deals: store the clean ones, the failing ones with a reason, and counts per reason."""
    checked = cut_lineage(quality.validate_opportunities(_raw(spark, root).opportunities))
    out = _output_root(spark)
    sinks.land_table(checked.filter(F.col("reason").isNull()).drop("reason"), out, "opportunities_clean")
    bad = sinks.land_table(checked.filter(F.col("reason").isNotNull()), out, "opportunities_quarantine")
    sinks.land_table(bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), out, "opportunities_quarantine_counts")
    return bad


def data_dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    columns = {name: raw.stored_columns(name) for name in ("opportunities", "accounts", "sales_teams", "products")}
    return quality.data_dictionary_coverage(spark, raw.data_dictionary(), columns)


def load_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Land the glossary as stored and return the landed rows."""
    landed = sinks.load_data_dictionary(_raw(spark, root), _output_root(spark))
    return landed.select("table_name", "field", "description")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 25 declared checks over the staged, intermediate and mart relations."""
    m = _model(spark, root)
    # each mart feeds two or three checks: store it once (marts are small aggregates)
    marts = run_concurrently({name: (lambda make=make: cut_lineage(make())) for name, make in build.mart_builders(m).items()})
    return _published(spark, "quality_report", quality.quality_report({**m.relations(), **marts}))


# ---------------------------------------------------------------- change feed


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).opportunity_updates


def _output_root(spark: SparkSession) -> str:
    """Where named jobs store their tables: ``spark.dealflow.output.dir``, else a fixed folder under ``spark.checkpoint.dir``.

    Both outlast the session, so a later one finds the tables and resumes the
    streams.  Only a session without either gets a folder of its own.
    """
    lasting = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return spark.conf.get("spark.dealflow.output.dir", None) or join_path(lasting, "dealflow-output")


def _published(spark: SparkSession, name: str, df: DataFrame, order=None) -> DataFrame:
    """Publish ``df`` under ``name`` in place of the previous build; return the stored rows."""
    stored = publish(df, _output_root(spark), name)
    return stored.orderBy(*order) if order else stored


def _job_folder(spark: SparkSession, name: str, root: str) -> str:
    """The lasting folder of one job over one extract folder: stream progress, state and outputs.

    A second call with the same source resumes from the stored progress
    instead of starting over.
    """
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return join_path(_output_root(spark), "jobs", name, source)


def _feed_folder(spark: SparkSession, name: str, root: str) -> str:
    """The job folder for the feed as it now is: a feed file that was replaced is read from the start."""
    return join_path(_job_folder(spark, name, root), feeds.feed_version(spark, join_path(root, "opportunity_updates.parquet")))


def upsert_deal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into a current-deals table with a restartable stream; return the result."""
    base = stream_folders(_feed_folder(spark, "upsert", root))
    store = DealStateStore(spark, base["state"])
    stream = feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet"))
    feeds.maintain_deal_state(stream, store, base["checkpoint"])
    return store.current()


def deal_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the deal history from the change feed as a stream (append and close versions)."""
    from dealflow.plans.refresh import HistoryRefresh

    base = stream_folders(_feed_folder(spark, "history", root))
    history = HistoryRefresh(spark, base["output"])
    stream = feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet"))
    feeds.for_each_batch(stream, base["checkpoint"], [history.apply])
    return history.read()


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return changes.stage_durations(_updates(spark, root))


def stage_velocity_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Measured days to engage and to close per product series, size tier and office."""
    m = _model(spark, root)
    updates = _updates(spark, root)
    state = staging.stage_opportunities(changes.as_opportunities(changes.current_deals(updates)))
    current = enrich.enrich_deals(state, m.stg_sales_teams, m.stg_accounts, m.stg_products, m.as_of, m.rules, m.broadcastable)
    return changes.stage_velocity_by_segment(changes.stage_durations(updates), current)


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return changes.late_changes(_updates(spark, root))


def observed_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    return changes.observed_funnel_counts(_updates(spark, root))


def pipeline_movement(spark: SparkSession, root: str) -> DataFrame:
    """How deals entered, left and returned to the open pipeline in each month."""
    return changes.pipeline_movement(_updates(spark, root))


def reconcile_snapshot_with_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every deal on which the snapshot and the change feed disagree, and in what."""
    return reconcile.reconcile_snapshot_with_feed(_model(spark, root).stg_opportunities, _updates(spark, root))


def stalled_deal_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each open deal on the day it stalls, kept current by a restartable stream."""
    base = stream_folders(_feed_folder(spark, "stalled-deals", root))
    watch = StallWatch(spark, base["output"])
    feeds.for_each_batch(feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet")), base["checkpoint"], [watch.apply])
    return watch.read(DEFAULT_AS_OF)


def streaming_change_counts(spark: SparkSession, root: str) -> DataFrame:
    base = stream_folders(_feed_folder(spark, "distinct-change-counts", root))
    output = VersionedTable(spark, base["output"])
    stream = feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet"))
    feeds.run_change_counts(stream, output, base["checkpoint"])
    return output.read()


def streaming_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    base = stream_folders(_feed_folder(spark, "daily-bookings", root))
    output = VersionedTable(spark, base["output"])

    def bookings(change):
        output.write(changes.daily_bookings(change.current), change.version)

    stream = feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet"))
    feeds.maintain_deal_state(stream, DealStateStore(spark, base["state"]), base["checkpoint"], [bookings])
    return output.read()


def streaming_deal_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Open-deal scores kept current as the change feed streams in (incremental rescoring)."""
    from dealflow.plans.refresh import ScoreRefresh

    m = _model(spark, root)
    base = stream_folders(_feed_folder(spark, "deal-scoring", root))
    teams, accounts, products = m.stg_sales_teams, m.stg_accounts, m.stg_products
    small = m.broadcastable

    def enrich_state(state):
        staged = staging.stage_opportunities(changes.as_opportunities(state))
        return enrich.enrich_deals(staged, teams, accounts, products, m.as_of, m.rules, small)

    scores = ScoreRefresh(spark, base["output"], enrich_state, small["products"], m.rules)
    stream = feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet"))
    feeds.maintain_deal_state(stream, DealStateStore(spark, base["state"]), base["checkpoint"], [scores])
    return scores.scores.read().orderBy(F.col("deal_score").desc())


# ---------------------------------------------------------------- landing and publishing


def load_crm_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Land the four raw extracts with declared types; rows landed per table."""
    return sinks.load_crm_extracts(_raw(spark, root), _output_root(spark))


def write_marts(spark: SparkSession, root: str) -> DataFrame:
    """Store the four marts as folders; rows read back per mart."""
    m = _model(spark, root)
    marts = run_concurrently({name: make for name, make in build.mart_builders(m).items()})
    return sinks.write_marts(marts, join_path(_output_root(spark), "mart_folders"))


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts as of a month ago, then as of today; rows shown and kept per mart."""
    out = join_path(_output_root(spark), "published")
    for as_of in (dt.date(2025, 12, 1), DEFAULT_AS_OF):
        marts = build.mart_builders(CrmModel.from_folder(spark, root, as_of=as_of))
        publish_all(marts, out)
    return publication_report(spark, out, sorted(marts))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Expose the six staging and intermediate relations to SQL; rows per view."""
    return sinks.register_views(spark, _model(spark, root).relations())


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every output (in place of the previous build) and run the checks; rows per output."""
    counts, _ = build.build_marts(spark, root, join_path(_output_root(spark), "build"))
    return counts


# ---------------------------------------------------------------- account hierarchy


def account_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.account_hierarchy_rollup(_model(spark, root).stg_accounts)


def parent_group_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    tree = cut_lineage(hierarchy.account_hierarchy_rollup(m.stg_accounts))
    return hierarchy.parent_group_revenue(tree, m.stg_opportunities)


# ---------------------------------------------------------------- win probability


# ---------------------------------------------------------------- score history


# ---------------------------------------------------------------- incremental marts


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay the change feed as a stream, refreshing the four marts per micro-batch; rows per mart."""
    from dealflow.plans.refresh import MartRefresh

    m = _model(spark, root)
    base = stream_folders(_feed_folder(spark, "mart-refresh", root))
    refresh = MartRefresh(spark, base["output"], m.stg_sales_teams, m.stg_accounts, m.stg_products, m.as_of, m.rules, m.broadcastable)
    stream = feeds.read_change_table(spark, join_path(root, "opportunity_updates.parquet"))
    feeds.maintain_deal_state(stream, DealStateStore(spark, base["state"]), base["checkpoint"], [refresh])
    return sinks.row_counts(refresh.marts(), "mart")
