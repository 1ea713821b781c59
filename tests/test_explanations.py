"""Terms, revisions and latest votes against plain Python over the same rows."""

import math
import os
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stancewatch import jobs, schemas
from stancewatch.operators import approval


def words(text):
    return {piece.strip(string.punctuation) for piece in re.split("[ \t\n\r\f\x0b]+", text.lower())} - {""}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stance_terms(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    totals, counts = Counter(), defaultdict(Counter)
    for row in spark.read.parquet(f"{tables}/posts.parquet").select("candidate", "text", "polarity", "subjectivity").collect():
        if None in tuple(row) or row.polarity == 0 or row.subjectivity >= 0.5:
            continue
        side = row.polarity > 0
        totals[row.candidate, side] += 1
        for word in words(row.text):
            counts[row.candidate, word][side] += 1
    leaning = defaultdict(list)
    for (candidate, word), own in counts.items():
        shares = [(own[side] + 0.5) / (totals[candidate, side] + 1) for side in (True, False)]
        lean = round(math.log(shares[0] / shares[1]), 6)
        if lean:
            leaning[candidate, "approve" if lean > 0 else "disapprove"].append((-abs(lean), word, own[True], own[False], lean))
    expected = {
        (*key, rank, *row[1:4]): row[4] for key, rows in leaning.items() for rank, row in enumerate(sorted(rows)[:20], 1)
    }
    found = {tuple(row)[:-1]: row.lean for row in jobs.stance_terms(spark, tables).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[key] - lean) < 2e-6 for key, lean in expected.items())


def test_summary_revisions(spark, sf001, tmp_path):
    old = {row.pk: row for row in jobs.build_summary(spark, sf001).collect()}
    found = {row.pk: row for row in jobs.summary_revisions(spark, sf001, str(tmp_path)).collect()}
    new = {row.pk: row for row in jobs.recurring_refresh(spark, sf001, str(tmp_path)).collect()}
    assert found.keys() == {key for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    for key, row in found.items():
        before, after = old.get(key), new.get(key)
        assert row.change == ("added" if before is None else "removed" if after is None else "changed")
        assert (row.old_votes, row.old_pct) == ((before.votes, before.votes_opinion_pct) if before else (None, None))
        assert (row.new_votes, row.new_pct) == ((after.votes, after.votes_opinion_pct) if after else (None, None))
        assert (row.candidate, row.date, row.time_frame) == ((after or before).candidate, (after or before).date, (after or before).time_frame)
    assert "added" in {row.change for row in found.values()}
    assert jobs.summary_revisions(spark, sf001, str(tmp_path)).count() == 0


def test_revisions_treat_nulls_as_values(spark):
    summary = spark.createDataFrame([("a", None, 1), ("b", None, 1), ("c", "x", 1)], "pk string, candidate string, votes long")
    summary = summary.select("pk", *(F.col(f.name).cast(f.dataType) if f.name in summary.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SUMMARY.fields[1:]))
    new = summary.where("pk <> 'c'").withColumn("candidate", F.when(F.col("pk") == "b", "y"))
    found = {row.pk: row.change for row in approval.summary_revisions(summary, new).collect()}
    assert found == {"b": "changed", "c": "removed"}
