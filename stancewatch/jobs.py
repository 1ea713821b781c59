"""Published queries, one function per query taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``posts.parquet``,
``raw_posts.parquet``, ...).  Each function reads what it needs with declared
schemas, pins the session to UTC and returns a DataFrame; jobs that write
(stores, serving tables, stream sinks) do so under the session's checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancewatch import schemas
from stancewatch.operators import approval, classifier, evaluation, monitoring, names, scoring, search, terms
from stancewatch.operators import posts as posts_ops
from stancewatch.plans import history, ingest, refetches, refresh
from stancewatch.session import use_utc, work_dir
from stancewatch.sources import tables as src
from stancewatch.sources import views
from stancewatch.sources.serving import ServingTable, VersionedTable
from stancewatch.sources.store import PostStore
from stancewatch.streaming import feeds


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return src.load_posts(spark, src.table_path(tables_dir, "posts"))


# --- approval --------------------------------------------------------------


def daily_stance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.daily_stance(_posts(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.daily_totals(_posts(spark, tables_dir))


def daily_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.daily_shares(_posts(spark, tables_dir))


def daily_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.daily_approval(_posts(spark, tables_dir))


def collapse_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.collapse_days(_posts(spark, tables_dir))


def weekly_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.weekly_approval(_posts(spark, tables_dir))


def monthly_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.monthly_approval(_posts(spark, tables_dir))


def all_time_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.all_time_frames(_posts(spark, tables_dir))


def build_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.build_summary(_posts(spark, tables_dir))


def check_summary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.check_summary_keys(build_summary(spark, tables_dir))


def summary_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.summary_consistency_check(build_summary(spark, tables_dir))


def approval_trend_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.approval_trend_7day(_posts(spark, tables_dir))


def weekly_approval_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.weekly_approval_change(_posts(spark, tables_dir))


def approval_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.approval_margin(_posts(spark, tables_dir))


def stance_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.stance_terms(_posts(spark, tables_dir))


# --- inputs ----------------------------------------------------------------


def _table(tables_dir: str, name: str) -> str:
    return src.table_path(tables_dir, name)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return src.scan_raw_posts(spark, _table(tables_dir, "raw_posts"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return src.read_search_responses(spark, _table(tables_dir, "search_responses"))


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return src.load_watchlist(spark, _table(tables_dir, "watchlist"))


def _sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return src.load_labeled_sample(spark, _table(tables_dir, "labeled_sample"))


def _lexicons(spark: SparkSession, tables_dir: str) -> ingest.Lexicons:
    return ingest.Lexicons(
        src.load_lexicon(spark, _table(tables_dir, "lexicon")),
        src.load_modifiers(spark, _table(tables_dir, "modifiers")),
    )


def _store(spark: SparkSession, tables_dir: str, path: str | None = None) -> PostStore:
    """A writable store for this run that extends the stored posts without
    copying them: the table in ``tables_dir`` is read as a snapshot and new
    rows go to ``path``, by default a fresh folder under the checkpoint folder."""
    use_utc(spark)
    return PostStore(spark, path or work_dir(spark, "post-store"), snapshots=(_table(tables_dir, "posts"),))


def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = _lexicons(spark, tables_dir)
    return evaluation.label_predictions(_sample(spark, tables_dir), lex.lexicon, lex.modifiers)


def _backfill_range(spark: SparkSession, tables_dir: str) -> ingest.BackfillRange:
    query, candidate = ingest.watchlist_entry(_watchlist(spark, tables_dir), 0)
    return ingest.BackfillRange(query=query, candidate=candidate)


# --- sources and sinks -----------------------------------------------------


def scan_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir)


def scan_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return src.scan_search_responses(spark, _table(tables_dir, "search_responses"))


def load_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _watchlist(spark, tables_dir)


def load_labeled_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sample(spark, tables_dir)


def create_post_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return PostStore(spark, _table(tables_dir, "posts")).create_if_missing()


def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    views.register_views(_posts(spark, tables_dir))
    return views.scan_view(spark, "all_time_frames")


def publish_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    serving = ServingTable(spark, work_dir(spark, "serving"))
    return serving.publish(build_summary(spark, tables_dir))


# --- search and landed posts ----------------------------------------------


def match_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.match_keywords(_raw(spark, tables_dir), _watchlist(spark, tables_dir))


def latest_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.latest_per_query(_raw(spark, tables_dir), _watchlist(spark, tables_dir))


def top_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.top_per_day(src.flatten_responses(_responses(spark, tables_dir)))


def sort_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.sort_posts(src.flatten_responses(_responses(spark, tables_dir)))


def compose_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_ops.compose_texts(_raw(spark, tables_dir))


def post_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_ops.post_keys(_raw(spark, tables_dir), _watchlist(spark, tables_dir))


def validate_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = work_dir(spark, "quarantined-posts")
    posts_ops.validate_raw_posts(_raw(spark, tables_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_ops.duplicate_landings(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_ops.late_arrivals(_raw(spark, tables_dir))


def store_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_ops.store_integrity_check(_posts(spark, tables_dir))


def backfill_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.backfill_gap_days(
        _responses(spark, tables_dir), _watchlist(spark, tables_dir), ingest.BACKFILL_START, ingest.BACKFILL_END
    )


def watchlist_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.watchlist_name_conflicts(_watchlist(spark, tables_dir))


def candidate_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.candidate_aliases(_watchlist(spark, tables_dir), _posts(spark, tables_dir))


def missed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.missed_mentions(_raw(spark, tables_dir), _watchlist(spark, tables_dir), _posts(spark, tables_dir))


# --- store monitoring ------------------------------------------------------


def author_concentration_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.author_concentration_daily(_posts(spark, tables_dir))


def approval_by_normalized_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approval.approval_by_normalized_candidate(_posts(spark, tables_dir))


def mention_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.mention_volume_daily(_posts(spark, tables_dir))


def share_of_voice_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.share_of_voice_daily(_posts(spark, tables_dir))


def top_posts_per_candidate_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.top_posts_per_candidate_day(_posts(spark, tables_dir))


def mention_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.mention_bursts(_posts(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.author_activity(_posts(spark, tables_dir))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.top_authors(_posts(spark, tables_dir))


def approx_distinct_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_distinct_authors_daily(_posts(spark, tables_dir))


def approx_vote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_vote_quantiles(_posts(spark, tables_dir))


def polarity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.polarity_histogram(_posts(spark, tables_dir))


def filtered_out_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.filtered_out_share(_posts(spark, tables_dir))


# --- scoring ---------------------------------------------------------------


def score_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = _lexicons(spark, tables_dir)
    scored = scoring.with_scores(_posts(spark, tables_dir).select("pk", "text"), "pk", "text", lex.lexicon, lex.modifiers)
    return scored.select("pk", "polarity")


def score_subjectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = _lexicons(spark, tables_dir)
    scored = scoring.with_scores(_posts(spark, tables_dir).select("pk", "text"), "pk", "text", lex.lexicon, lex.modifiers)
    return scored.select("pk", "subjectivity")


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.lexicon_coverage(_posts(spark, tables_dir), _lexicons(spark, tables_dir).lexicon)


def rescore_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = _lexicons(spark, tables_dir)
    return scoring.rescore_store(_posts(spark, tables_dir), lex.lexicon, lex.modifiers)


# --- evaluation ------------------------------------------------------------


def drop_last_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.drop_last_row(_sample(spark, tables_dir))


def label_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir)


def evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.evaluate_classifier(_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_predictions(spark, tables_dir))


def roc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_points(_predictions(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(_predictions(spark, tables_dir))


def roc_curve_by_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_curve_by_polarity(_predictions(spark, tables_dir))


def auc_by_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.auc_by_polarity(_predictions(spark, tables_dir))


def subjectivity_cut_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.subjectivity_cut_sweep(_predictions(spark, tables_dir))


def neutral_band_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.neutral_band_sweep(_predictions(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.label_conflicts(_sample(spark, tables_dir))


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classifier.train_and_predict(_sample(spark, tables_dir))


# --- ingest pipelines ------------------------------------------------------


def ingest_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    batch = ingest.ingest_live(_raw(spark, tables_dir), _watchlist(spark, tables_dir), _lexicons(spark, tables_dir), store)
    return store.append(batch)


def ingest_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    r = _backfill_range(spark, tables_dir)
    batch = ingest.ingest_backfill(_responses(spark, tables_dir), r, _lexicons(spark, tables_dir), store)
    return store.append(batch)


def backfill_from_landed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    wl = _watchlist(spark, tables_dir)
    r = _backfill_range(spark, tables_dir)
    row = wl.where(F.col("query_rank") == 0)
    batch = ingest.backfill_from_landed_posts(_raw(spark, tables_dir), row, r, _lexicons(spark, tables_dir), store)
    return store.append(batch)


def live_batch_against_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    return ingest.live_batch_against_store(
        _raw(spark, tables_dir), _watchlist(spark, tables_dir), _lexicons(spark, tables_dir), store
    )


def recurring_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest and republish.  Runs that name the same ``state_dir`` extend one
    store and one serving table; by default each run starts afresh."""
    state = state_dir or work_dir(spark, "refresh")
    store = _store(spark, tables_dir, f"{state}/posts")
    serving, sums = ServingTable(spark, f"{state}/summary"), VersionedTable(spark, f"{state}/day-sums")
    return refresh.recurring_refresh(
        _raw(spark, tables_dir), _watchlist(spark, tables_dir), _lexicons(spark, tables_dir), store, serving, sums
    )


def summary_revisions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """What a recurring run changes in the published summary.  With a ``state_dir``
    the summary that earlier runs left there is the old one."""
    state = state_dir or work_dir(spark, "revisions")
    old = approval.build_summary(_store(spark, tables_dir, f"{state}/posts").read()).checkpoint(eager=True)
    return approval.summary_revisions(old, recurring_refresh(spark, tables_dir, state))


def approval_latest_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir)
    return refetches.approval_latest_votes(
        _raw(spark, tables_dir), _watchlist(spark, tables_dir), _lexicons(spark, tables_dir), store
    )


def live_run_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """What each three-hourly run would have stored.  The store and the summary
    stay in ``state_dir``, by default a fresh folder."""
    state = state_dir or work_dir(spark, "run-history")
    store = _store(spark, tables_dir, f"{state}/posts")
    return history.live_run_history(
        _raw(spark, tables_dir),
        _watchlist(spark, tables_dir),
        _lexicons(spark, tables_dir),
        store,
        ServingTable(spark, f"{state}/summary"),
    )


# --- streams ---------------------------------------------------------------
# Each job reads its landed table as a file stream, runs every available
# micro-batch to completion (a scheduler would start the same query with a
# processing-time trigger instead) and returns the table the stream wrote.
# Progress and results stay in ``state_dir``: a job called again with the same one
# goes on where it stopped.  By default each call starts afresh.


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_landed_posts(spark, _table(tables_dir, "raw_posts"))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "stream-ingest")
    store = _store(spark, tables_dir, f"{state}/posts")
    _await(
        feeds.stream_ingest(
            _landed(spark, tables_dir),
            _watchlist(spark, tables_dir),
            _lexicons(spark, tables_dir),
            store,
            f"{state}/progress",
        )
    )
    return store.appended()


def stream_refresh_summary(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "stream-refresh")
    store = _store(spark, tables_dir, f"{state}/posts")
    serving = ServingTable(spark, f"{state}/summary")
    _await(
        feeds.stream_ingest(
            _landed(spark, tables_dir),
            _watchlist(spark, tables_dir),
            _lexicons(spark, tables_dir),
            store,
            f"{state}/progress",
            serving=serving,
            sums=VersionedTable(spark, f"{state}/day-sums"),
        )
    )
    return serving.read()


def stream_backfill_responses(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    state = state_dir or work_dir(spark, "stream-backfill")
    store = _store(spark, tables_dir, f"{state}/posts")
    responses = feeds.read_saved_responses(spark, _table(tables_dir, "search_responses"))
    r, staged = _backfill_range(spark, tables_dir), f"{state}/archive"
    _await(feeds.stage_backfill(responses, r, staged, f"{state}/progress"))
    feeds.store_staged(spark, staged, r, _lexicons(spark, tables_dir), store)
    return store.appended()


def stream_first_landings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "first-landings")
    _await(feeds.stream_first_landings(_landed(spark, tables_dir), f"{state}/landings", f"{state}/progress"))
    return spark.read.schema(schemas.RAW_POSTS).parquet(f"{state}/landings")


def stream_validate_landings(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "quarantine")
    _await(feeds.stream_validate_landings(_landed(spark, tables_dir), f"{state}/landings", f"{state}/progress"))
    return spark.read.parquet(f"{state}/landings")


def stream_late_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "late-monitor")
    _await(feeds.stream_late_monitor(_landed(spark, tables_dir), f"{state}/days", f"{state}/progress"))
    return feeds.latest_version(spark, f"{state}/days")


def stream_daily_mentions(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "daily-mentions")
    _await(
        feeds.stream_daily_mentions(
            _landed(spark, tables_dir), _watchlist(spark, tables_dir), f"{state}/log", f"{state}/progress"
        )
    )
    return feeds.daily_mentions(spark, f"{state}/log")
