"""The Spark scorer against a plain-Python restatement of the same rules."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pyspark.sql import functions as F

from stancewatch import jobs
from stancewatch.operators import scoring
from stancewatch.sources import tables as src

WS = re.compile(r"[ \t\n\r\f\x0b]+")
PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenize(text):
    if text is None:
        return []
    return [p for p in (piece.strip(PUNCT) for piece in WS.split(text.lower())) if p]


def _mean_distinct(values):
    vals = {v for v in values if v is not None}
    return sum(vals) / len(vals) if vals else None


def clean(rows, value_cols):
    grouped = defaultdict(list)
    for r in rows:
        tok = r["token"].strip(" ").lower()
        if not tok or WS.search(tok):
            continue
        grouped[tok].append(r)
    out = {}
    for tok, rs in grouped.items():
        out[tok] = {c: _mean_distinct([r[c] for r in rs]) for c in value_cols}
        if "kind" in rs[0]:
            out[tok]["kind"] = min(r["kind"].strip(" ").lower() for r in rs)
    return out


def score(text, lex, mods):
    toks = tokenize(text)
    but = toks.index("but") + 1 if "but" in toks else 0
    s, n_val, subj = Decimal(0), 0, []
    for i, tok in enumerate(toks):
        entry = lex.get(tok)
        if entry is None:
            continue
        prev = [toks[i - k] if i - k >= 0 else None for k in (1, 2, 3)]
        if entry["valence"] is not None:
            v = Decimal(entry["valence"])
            for p, scale in zip(prev, (Decimal(1), Decimal("0.95"), Decimal("0.9"))):
                kind = mods.get(p, {}).get("kind") if p else None
                step = Decimal("0.293") * scale
                if kind == "booster":
                    v = v - step if v < 0 else v + step
                elif kind == "dampener":
                    v = v + step if v < 0 else v - step
                elif kind == "negator":
                    v = v * Decimal("-0.74")
            pos = i + 1
            if but and pos < but:
                v *= Decimal("0.5")
            elif but and pos > but:
                v *= Decimal("1.5")
            s += v
            n_val += 1
        if entry["subjectivity"] is not None:
            factor = Decimal(1)
            m = mods.get(prev[0]) if prev[0] else None
            if m and m["kind"] in ("booster", "dampener"):
                factor = m["intensity"] if m["intensity"] is not None else Decimal(1)
            subj.append(min(Decimal(entry["subjectivity"]) * factor, Decimal(1)))
    if n_val == 0:
        polarity = 0.0
    else:
        excl = min((text or "").count("!"), 4) * Decimal("0.292")
        q = (text or "").count("?")
        ques = Decimal("0.96") if q > 3 else (q * Decimal("0.18") if q >= 2 else Decimal(0))
        if s > 0:
            s += excl + ques
        elif s < 0:
            s -= excl + ques
        f = float(s)
        compound = f / math.sqrt(f * f + 15.0)
        polarity = float(Decimal(repr(compound)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) + 0.0
    subjectivity = float(sum(subj) / len(subj)) if subj else 0.0
    return polarity, subjectivity


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_match_plain_rules(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    lex = clean([r.asDict() for r in src.load_lexicon(spark, src.table_path(d, "lexicon")).collect()], ["valence", "subjectivity"])
    mods = clean([r.asDict() for r in src.load_modifiers(spark, src.table_path(d, "modifiers")).collect()], ["intensity"])
    texts = {r.pk: r.text for r in src.load_posts(spark, src.table_path(d, "posts")).select("pk", "text").collect()}
    pol = dict(jobs.score_polarity(spark, d).collect())
    subj = dict(jobs.score_subjectivity(spark, d).collect())
    assert set(pol) == set(texts) == set(subj)
    bad = []
    for pk, text in texts.items():
        p, s = score(text, lex, mods)
        if abs(pol[pk] - p) > 1e-9 or abs(subj[pk] - s) > 1e-9:
            bad.append((pk, text[:80] if text else text, pol[pk], p, subj[pk], s))
    assert not bad, bad[:5]


def test_rule_cases(spark):
    # Texts and lexicon entries are made up for the test.
    lex = spark.createDataFrame(
        [
            (t, None if v is None else Decimal(v), Decimal(s))
            for t, v, s in [("good", "2.0", "0.4"), ("bad", "-2.5", "0.45"), ("Good", "2.0", "0.4"), ("no doubt", "1.0", "0.3"), ("meh", None, "0.5")]
        ],
        "token string, valence decimal(3,1), subjectivity decimal(3,2)",
    )
    mods = spark.createDataFrame(
        [("very", "booster", Decimal("1.3")), ("slightly", "Dampener", Decimal("0.7")), ("not", "negator", Decimal("1.0"))],
        "token string, kind string, intensity decimal(3,2)",
    )
    docs = spark.createDataFrame(
        [(1, "good"), (2, "not very good"), (3, "good but bad"), (4, "GOOD!!!!!!"), (5, None), (6, "no doubt"), (7, "meh")],
        "id long, text string",
    )
    got = {r.id: (r.polarity, r.subjectivity) for r in scoring.with_scores(docs, "id", "text", lex, mods).collect()}
    assert got[1] == (round(2 / math.sqrt(4 + 15), 4), 0.4)
    v = (2.0 + 0.293) * -0.74
    assert got[2][0] == round(v / math.sqrt(v * v + 15), 4)
    assert got[2][1] == pytest.approx(0.52)
    s = 2.0 * 0.5 - 2.5 * 1.5
    assert got[3][0] == round(s / math.sqrt(s * s + 15), 4)
    s = 2.0 + 4 * 0.292
    assert got[4][0] == round(s / math.sqrt(s * s + 15), 4)
    assert got[5] == (0.0, 0.0)
    assert got[6] == (0.0, 0.0)
    assert got[7] == (0.0, 0.5)


def test_token_rows_tokenize_once_and_list_previous_tokens(spark):
    docs = spark.range(1).select("id", F.concat(F.col("id").cast("string"), F.lit(" one, two three")).alias("text"))
    rows = scoring._token_rows(docs, "id", "text")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and "transform(" not in plan
    found = rows.where("tok is not null").orderBy("pos").select("pos", "tok", "p1", "p2", "p3").collect()
    assert [tuple(row) for row in found] == [
        (1, "0", None, None, None), (2, "one", "0", None, None), (3, "two", "one", "0", None), (4, "three", "two", "one", "0")
    ]
