"""Hand-derived cases for texts, keys, the insert-once store, publishing and
the classifier metrics.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stancewatch import schemas
from stancewatch.functions.text import backfill_text, live_text, tokens
from stancewatch.operators import approval, evaluation, search
from stancewatch.plans import ingest
from stancewatch.sources.serving import DuplicateKeys, ServingTable

EPOCH = 1717200000  # 2024-06-01 00:00:00 UTC
KEY_A = "u1_2024-06-01 00:00:00_A"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def _lexicons(spark):
    lex = spark.createDataFrame([("good", Decimal("2.0"), Decimal("0.40"))], schemas.LEXICON)
    mods = spark.createDataFrame([("very", "booster", Decimal("1.30"))], schemas.MODIFIERS)
    return ingest.Lexicons(lex, mods)


def _watchlist(spark):
    wl = spark.createDataFrame(
        [(0, "A", "alpha"), (1, "A", "beta"), (2, "B", "gamma"), (3, "C", None), (4, "D", "zzz qqq")],
        schemas.WATCHLIST,
    )
    return wl.withColumn("terms", tokens(F.col("query")))


def _raw(spark, rows):
    fetched = dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(pid, a, c, s, t, b, f or fetched) for pid, a, c, s, t, b, f in rows], schemas.RAW_POSTS
    )


def test_text_rules(spark):
    bodies = [None, "", "x", "xy", "[removed]", "a [deleted]b"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [
        (r.live, r.back)
        for r in df.select(
            live_text(F.lit("T"), F.col("body")).alias("live"), backfill_text(F.lit("T"), F.col("body")).alias("back")
        ).collect()
    ]
    assert got == [
        ("T", "T"),
        ("T", "T"),
        ("T", "T: x"),
        ("T: xy", "T: xy"),
        ("T: [removed]", "T"),
        ("T: a [deleted]b", "T: a b"),
    ]


def test_tokens(spark):
    df = spark.createDataFrame([("Renée's\tKETTERBY, (ok)\r\n--  x!",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["renée's", "ketterby", "ok", "x"], None]


def test_matching_needs_every_term_as_a_whole_token(spark):
    raw = _raw(
        spark,
        [
            (1, "u1", EPOCH, 3, "Alpha news", None, None),
            (2, "u2", EPOCH, 3, "alphabet", "gamma!", None),
            (3, "u3", EPOCH, 3, "zzz", "and QQQ", None),
            (4, "u4", EPOCH, 3, "zzz", None, None),
        ],
    )
    got = {(r.post_id, r.query_rank) for r in search.match_keywords(raw, _watchlist(spark)).collect()}
    assert got == {(1, 0), (2, 2), (3, 4)}


def test_live_key_goes_to_lowest_rank_and_other_candidates_get_own_rows(spark):
    raw = _raw(
        spark,
        [
            (1, "u1", EPOCH, 3, "alpha", None, None),
            (2, "u1", EPOCH, 9, "beta", None, None),
            (3, "u1", EPOCH, 7, "alpha gamma", None, None),
        ],
    )
    rows = {r.pk: r.votes for r in ingest.live_batch(raw, _watchlist(spark)).collect()}
    assert rows[KEY_A] == 3
    assert rows["u1_2024-06-01 00:00:00_B"] == 7


def test_backfill_key_goes_to_highest_score(spark):
    posts = [
        {"id": "a", "author": "u1", "created_utc": EPOCH, "score": 3, "title": "t", "selftext": "", "num_comments": 0},
        {"id": "b", "author": "u1", "created_utc": EPOCH, "score": 9, "title": "t", "selftext": "", "num_comments": 0},
    ]
    responses = spark.createDataFrame(
        [(1, "Alpha ", EPOCH - 3600, EPOCH + 82800, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), posts)],
        schemas.SEARCH_RESPONSES,
    )
    r = ingest.BackfillRange(query="alpha", candidate="A", start="2024-06-01", end="2024-06-01")
    rows = {x.pk: x.votes for x in ingest.backfill_batch(responses, r).collect()}
    assert rows == {KEY_A: 9}


def _posts(spark, rows):
    data = []
    for i, (c, ts, v, p, s) in enumerate(rows):
        t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
        data.append((f"k{i}", f"u{i}", t, "x", v, c, p, s, t.date().replace(day=1)))
    return spark.createDataFrame(data, schemas.POSTS)


def test_publish_replaces_whole_table_and_refuses_repeated_keys(spark, scratch):
    serving = ServingTable(spark, f"{scratch}/serving")
    first = approval.build_summary(_posts(spark, [("A", "2024-06-01 08:00:00", 3, 0.5, 0.1)]))
    assert serving.publish(first).count() == 3
    second = approval.build_summary(_posts(spark, [("B", "2024-06-02 08:00:00", 3, -0.5, 0.1)]))
    served = serving.publish(second)
    assert {r.candidate for r in served.collect()} == {"B"}
    with pytest.raises(DuplicateKeys):
        serving.publish(second.unionByName(second))
    assert {r.candidate for r in serving.read().collect()} == {"B"}
    assert serving.declared_key() == ["pk"]


def _predictions(spark):
    rows = (
        [(0.5, 0.1, "Positive")] * 3
        + [(-0.5, 0.1, "Positive")]
        + [(-0.5, 0.1, "Negative")] * 2
        + [(0.5, 0.1, "Negative")]
        + [(0.0, 0.1, "Positive"), (0.5, 0.5, "Positive"), (0.5, 0.1, "Neutral")]
    )
    from stancewatch.functions.labels import is_evaluable, label_polarity

    df = spark.createDataFrame([(i, p, s, t) for i, (p, s, t) in enumerate(rows)], "row_id long, polarity double, subjectivity double, correct_sentiment string")
    return df.select(
        "row_id",
        "polarity",
        "subjectivity",
        label_polarity(F.col("polarity")).alias("pred_label"),
        "correct_sentiment",
        is_evaluable(F.col("polarity"), F.col("subjectivity"), F.col("correct_sentiment")).alias("evaluable"),
    )


def test_classifier_metrics(spark):
    pred = _predictions(spark)
    row = evaluation.evaluate_classifier(pred).first()
    assert row.n == 7 and row.accuracy == pytest.approx(5 / 7) and row.accuracy_2dp == 0.71
    assert row.auc == pytest.approx(17 / 24)
    points = [(r.step, r.threshold, r.fpr, r.tpr) for r in evaluation.roc_points(pred).orderBy("step").collect()]
    assert points[0] == (0, None, 0.0, 0.0)
    assert points[1][1:] == (1, pytest.approx(1 / 3), pytest.approx(3 / 4))
    assert points[2][1:] == (0, 1.0, 1.0)
    assert evaluation.roc_auc(pred).first().auc == pytest.approx(17 / 24)
    cm = {(r.correct_sentiment, r.pred_label): r.n for r in evaluation.confusion_matrix(pred).collect()}
    assert cm == {("Positive", "Positive"): 3, ("Positive", "Negative"): 1, ("Negative", "Negative"): 2, ("Negative", "Positive"): 1}
    cut = {r.cut: r.n for r in evaluation.subjectivity_cut_sweep(pred).collect()}
    assert cut[0.5] == 7 and cut[0.1] == 0 and cut[0.6] == 8


def test_polarity_auc_is_the_rank_statistic(spark, sf001):
    from stancewatch import jobs

    pred = jobs.label_predictions(spark, sf001).where("evaluable").collect()
    pos = [r.polarity for r in pred if r.correct_sentiment == "Positive"]
    neg = [r.polarity for r in pred if r.correct_sentiment != "Positive"]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    row = jobs.auc_by_polarity(spark, sf001).first()
    assert (row.n_pos, row.n_neg) == (len(pos), len(neg))
    assert row.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_held_out_classifier_beats_majority(spark, data_root):
    from stancewatch import jobs
    from stancewatch.operators.classifier import split_held_out, usable_rows
    from stancewatch.sources import tables as src

    d = f"{data_root}/sf0.1"
    sample = src.load_labeled_sample(spark, src.table_path(d, "labeled_sample"))
    train, test = split_held_out(usable_rows(sample))
    truth = dict(test.select("row_id", "correct_sentiment").collect())
    pred = dict(jobs.train_sentiment_classifier(spark, d).collect())
    assert set(pred) == set(truth)
    accuracy = sum(pred[k] == truth[k] for k in truth) / len(truth)
    majority = train.groupBy("correct_sentiment").count().agg(F.max("count")).first()[0] / train.count()
    assert train.count() >= 1000
    assert accuracy >= 0.55 and accuracy >= majority


def test_streamed_backfill_equals_batch_backfill(spark, sf001):
    from stancewatch import jobs

    cols = schemas.POST_COLUMNS
    streamed = sorted(tuple(r[c] for c in cols) for r in jobs.stream_backfill_responses(spark, sf001).collect())
    batch = sorted(tuple(r[c] for c in cols) for r in jobs.ingest_backfill(spark, sf001).collect())
    assert streamed == batch and len(batch) > 0


def test_declared_schema_refuses_files_that_do_not_fit(spark, scratch):
    from stancewatch.sources import tables as src

    path = f"{scratch}/raw_missing_title.parquet"
    good = _raw(spark, [(1, "u1", EPOCH, 3, "alpha", None, None)])
    good.drop("title").write.parquet(path)
    with pytest.raises(src.SchemaMismatch):
        src.scan_raw_posts(spark, path)
    wrong_type = f"{scratch}/raw_string_score.parquet"
    good.withColumn("score", F.col("score").cast("string")).write.parquet(wrong_type)
    with pytest.raises(src.SchemaMismatch):
        src.scan_raw_posts(spark, wrong_type)
    fine = f"{scratch}/raw_ok.parquet"
    good.write.parquet(fine)
    assert src.scan_raw_posts(spark, fine).count() == 1


def test_csv_watchlist_and_sample(spark, scratch):
    from stancewatch.sources import tables as src

    # Made-up workbook exports for the test.
    wl_path = f"{scratch}/watchlist.csv"
    with open(wl_path, "w", encoding="utf-8") as f:
        f.write("query_rank,candidate,query\n0,Renée Oakhurst ,renée\n1,A,\"Two Terms\"\n2,B,\n")
    sample_path = f"{scratch}/sample.csv"
    with open(sample_path, "w", encoding="utf-8") as f:
        f.write('row_id,text,correct_sentiment\n1,"line one\nline ""two""",Positive\n2,plain,\n')
    wl = {r.query_rank: (r.candidate, r.query, r.terms) for r in src.load_watchlist(spark, wl_path, "csv").collect()}
    assert wl == {0: ("Renée Oakhurst ", "renée", ["renée"]), 1: ("A", "Two Terms", ["two", "terms"]), 2: ("B", None, None)}
    sample = {r.row_id: (r.text, r.correct_sentiment) for r in src.load_labeled_sample(spark, sample_path, "csv").collect()}
    assert sample == {1: ('line one\nline "two"', "Positive"), 2: ("plain", None)}
