"""Keep the four marts current from batches of deal changes.

``MartRefresh`` is a refresh step for ``streaming.feeds.maintain_deal_state``.
The first batch builds every mart from the merged deal state; later batches
recompute only what the changed deals can affect and splice it into the
previous version:

* funnel mart: the engage months of the changed deals (before and after
  the change);
* rep mart: the per-rep statistics of the reps of the changed deals; the
  office means and rankings are then recomputed over the rep table, which is
  small;
* cohort mart: the engage months of the changed deals and of every deal of a
  rep whose tenure bucket moved; the rolling rate is recomputed over the
  (aggregated) cohort table;
* scoring mart: segment win-rate counts are updated from the changed deals
  and only changed deals and open deals of segments whose rounded rate
  moved are rescored (``ScoreRefresh``).

Each mart is written as a version numbered by batch, so a replayed batch
rewrites the same version and readers only ever see complete marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.columns import count_if, pct
from dealflow.functions.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from dealflow.operators import changes, cohorts, enrich, funnel, reps, scoring, staging
from dealflow.operators.ranking import null_safe_join
from dealflow.sources.storage import cut_lineage, join_path
from dealflow.sources.versioned import VersionedTable
from dealflow.streaming.feeds import StateChange

MONTH = "engage_cohort_month"
TABLES = ("mart_funnel_analysis", "rep_stats", "mart_rep_performance", "cohort_table", "mart_cohort_analysis", "mart_deal_scoring")


def _semi(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (null matches null)."""
    return null_safe_join(df, keys.select(column).distinct(), [column], "left_semi")


def _anti(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    return null_safe_join(df, keys.select(column).distinct(), [column], "left_anti")


SEGMENT = ("product_series", "account_size_tier")


class ScoreRefresh:
    """Keeps open-deal scores current from deal-state batches without rescoring every deal.

    Closed and won counts per segment are kept as a table and updated from
    the changed deals only (minus their previous version, plus their new
    one: exact integer arithmetic).  A batch then rescores the changed deals
    and the open deals of segments whose rounded win rate moved, and splices
    them into the previous scores.  A null series or tier never matches a
    segment, so such deals never need rescoring for history.
    """

    def __init__(self, spark: SparkSession, root: str, enrich_state, products_small: bool = False, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.counts = VersionedTable(spark, join_path(root, "segment_counts"))
        self.scores = VersionedTable(spark, join_path(root, "scores"))
        self.enrich_state = enrich_state
        self.products_small = products_small
        self.rules = rules

    def _score(self, deals: DataFrame, counts: DataFrame) -> DataFrame:
        rates = counts.select(*SEGMENT, pct("won", "closed").alias("segment_win_rate_pct"))
        rates = F.broadcast(rates) if self.products_small else rates
        open_rows = deals.filter(~F.col("is_closed")).join(rates, list(SEGMENT), "left")
        with_history = open_rows.withColumn("segment_win_rate_pct", F.coalesce(F.col("segment_win_rate_pct"), F.lit(0.0)))
        return scoring.score_columns(with_history, self.rules).select(*scoring.DEAL_SCORING_COLUMNS)

    @staticmethod
    def _closed_counts(deals: DataFrame, sign: int) -> DataFrame:
        closed = deals.filter(F.col("is_closed"))
        return closed.groupBy(*SEGMENT).agg(
            (F.count(F.lit(1)) * F.lit(sign)).cast("bigint").alias("closed"),
            (count_if(F.col("is_won")) * F.lit(sign)).cast("bigint").alias("won"),
        )

    def __call__(self, change: StateChange, deals: DataFrame | None = None) -> DataFrame:
        deals = cut_lineage(self.enrich_state(change.current)) if deals is None else deals
        previous_counts = self.counts.read_before(change.version)
        previous_scores = self.scores.read_before(change.version)
        if change.previous is None or previous_counts is None or previous_scores is None:
            counts = self._closed_counts(deals, 1)
            self.counts.write(counts, change.version)
            self.scores.write(self._score(deals, self.counts.read()), change.version)
            return self.scores.read()

        touched = change.batch.filter(F.col("opportunity_id").isNotNull()).select("opportunity_id").distinct()
        before = self.enrich_state(change.previous.join(touched, "opportunity_id", "left_semi"))
        after = deals.join(touched, "opportunity_id", "left_semi")
        delta = self._closed_counts(after, 1).unionByName(self._closed_counts(before, -1))
        summed = previous_counts.unionByName(delta).groupBy(*SEGMENT).agg(F.sum("closed").alias("closed"), F.sum("won").alias("won"))
        counts = cut_lineage(summed.filter(F.col("closed") > 0).select(*SEGMENT, F.col("closed").cast("bigint"), F.col("won").cast("bigint")))
        self.counts.write(counts, change.version)
        counts = self.counts.read()

        old_rates = previous_counts.select(*SEGMENT, pct("won", "closed").alias("_old"))
        new_rates = counts.select(*SEGMENT, pct("won", "closed").alias("_new"))
        moved = (
            old_rates.join(new_rates, list(SEGMENT), "full")
            .filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select(*SEGMENT)
        )
        stale = deals.join(moved, list(SEGMENT), "left_semi").select("opportunity_id").unionByName(touched).distinct()
        rescored = self._score(deals.join(stale, "opportunity_id", "left_semi"), counts)
        kept = previous_scores.join(stale, "opportunity_id", "left_anti")
        self.scores.write(kept.unionByName(rescored), change.version)
        return self.scores.read()


class MartRefresh:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        teams: DataFrame,
        accounts: DataFrame,
        products: DataFrame,
        as_of=DEFAULT_AS_OF,
        rules: Rules = DEFAULT_RULES,
        broadcastable: dict[str, bool] | None = None,
    ):
        self.spark = spark
        self.tables = {name: VersionedTable(spark, join_path(root, name)) for name in TABLES}
        self.teams, self.accounts, self.products = teams, accounts, products
        self.as_of, self.rules = as_of, rules
        self.small = broadcastable or enrich.measure_dimensions(
            {"sales_teams": teams, "accounts": accounts, "products": products}, rules
        )
        self.scoring = ScoreRefresh(spark, join_path(root, "scoring"), self.enriched, self.small["products"], rules)

    def enriched(self, state: DataFrame) -> DataFrame:
        staged = staging.stage_opportunities(changes.as_opportunities(state))
        return enrich.enrich_deals(staged, self.teams, self.accounts, self.products, self.as_of, self.rules, self.small)

    def _write(self, name: str, df: DataFrame, version: int) -> DataFrame:
        self.tables[name].write(df, version)
        return self.tables[name].read()

    def __call__(self, change: StateChange) -> None:
        deals = cut_lineage(self.enriched(change.current))
        previous = {name: table.read_before(change.version) for name, table in self.tables.items()}
        if change.previous is None or any(df is None for df in previous.values()):
            self.rebuild(deals, change)
        else:
            self.update(deals, change, previous)

    def rebuild(self, deals: DataFrame, change: StateChange) -> None:
        version = change.version
        self._write("mart_funnel_analysis", funnel.funnel_analysis(enrich.stage_transitions(deals, self.rules)), version)
        stats = self._write("rep_stats", reps.rep_stats(deals, self.as_of, self.rules), version)
        self._write("mart_rep_performance", reps.rank_reps(stats), version)
        table = self._write("cohort_table", cohorts.cohort_table(cohorts.cohort_counts(deals, self.as_of, self.rules)), version)
        self._write("mart_cohort_analysis", cohorts.add_rolling(table, ordered=False), version)
        self._write("mart_deal_scoring", self.scoring(change, deals), version)

    def update(self, deals: DataFrame, change: StateChange, previous: dict[str, DataFrame]) -> None:
        version = change.version
        touched = change.batch.filter(F.col("opportunity_id").isNotNull()).select("opportunity_id").distinct()
        before = self.enriched(change.previous.join(touched, "opportunity_id", "left_semi"))
        after = deals.join(touched, "opportunity_id", "left_semi")
        moved = before.select(MONTH, "sales_agent").unionByName(after.select(MONTH, "sales_agent"))

        # funnel: only the engage months the changed deals left or entered
        months = moved.filter(F.col(MONTH).isNotNull()).select(MONTH).distinct()
        fresh_funnel = funnel.funnel_analysis(enrich.stage_transitions(_semi(deals, months, MONTH), self.rules))
        self._write("mart_funnel_analysis", _anti(previous["mart_funnel_analysis"], months, MONTH).unionByName(fresh_funnel), version)

        # reps: statistics of the reps of the changed deals, then office context and ranks
        agents = moved.select("sales_agent").distinct()
        fresh_stats = reps.rep_stats(_semi(deals, agents, "sales_agent"), self.as_of, self.rules)
        stats = self._write("rep_stats", _anti(previous["rep_stats"], agents, "sales_agent").unionByName(fresh_stats), version)
        self._write("mart_rep_performance", reps.rank_reps(stats), version)

        # cohorts: months of the changed deals and of every deal of a rep whose tenure bucket moved
        tenure = reps.rep_tenure(deals, self.as_of, self.rules)
        old_tenure = reps.rep_tenure(_semi(self.enriched(change.previous), agents, "sales_agent"), self.as_of, self.rules)
        shifted = null_safe_join(
            _semi(tenure, agents, "sales_agent").select("sales_agent", F.col("tenure_bucket").alias("_new")),
            old_tenure.select("sales_agent", F.col("tenure_bucket").alias("_old")),
            ["sales_agent"],
            "full",
        ).filter(~F.col("_new").eqNullSafe(F.col("_old")))
        shifted_months = _semi(self.enriched(change.previous), shifted, "sales_agent").select(MONTH).unionByName(
            _semi(deals, shifted, "sales_agent").select(MONTH)
        )
        cohort_months = months.unionByName(shifted_months.filter(F.col(MONTH).isNotNull())).distinct()
        fresh_table = cohorts.cohort_table(cohorts.cohort_counts(_semi(deals, cohort_months, MONTH), tenure=tenure))
        table = self._write("cohort_table", _anti(previous["cohort_table"], cohort_months, MONTH).unionByName(fresh_table), version)
        self._write("mart_cohort_analysis", cohorts.add_rolling(table, ordered=False), version)

        # scoring: changed deals and open deals of segments whose win rate moved
        self._write("mart_deal_scoring", self.scoring(change, deals), version)

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.tables[name].read() for name in TABLES if name.startswith("mart_")}


class HistoryRefresh:
    """Keeps the deal history (every version with its validity interval) current from the stream.

    Each batch's changes are appended to a change log (one folder per batch,
    rewritten whole on replay).  The versions of the deals a batch touched
    are then rebuilt from their logged changes, which closes the previous
    current version and places late changes in order, and spliced into the
    previous history version; other deals' rows are kept as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log_root = join_path(root, "change_log")
        self.history = VersionedTable(spark, join_path(root, "history"))

    def __call__(self, change: StateChange) -> None:
        self.apply(change.batch, change.version)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Fold one batch of changes into the history (usable directly with ``feeds.for_each_batch``)."""
        batch = batch.filter(F.col("opportunity_id").isNotNull())
        batch.write.mode("overwrite").parquet(join_path(self.log_root, f"batch={version}"))
        touched = batch.select("opportunity_id").distinct()
        logged = self.spark.read.parquet(self.log_root).filter(F.col("batch") <= version).drop("batch")
        fresh = changes.deal_history(logged.join(touched, "opportunity_id", "left_semi"))
        previous = self.history.read_before(version)
        kept = previous.join(touched, "opportunity_id", "left_anti") if previous is not None else None
        self.history.write(fresh if kept is None else kept.unionByName(fresh), version)

    def read(self) -> DataFrame | None:
        return self.history.read()
