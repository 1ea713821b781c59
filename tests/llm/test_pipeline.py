"""All stages of the pipeline on made-up documents."""

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from stancewatch.llm import bpe, queries


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(3)
    words = "the of and in to river house green stone walk light under over paper cloud morning simple answer garden winter".split()
    good = [" ".join(draw.choice(words) for _ in range(150)) + "." for _ in range(120)]
    copied = good[5].split()
    copied[70] = "changed"
    rows = [(i, text, "en", f"s{i % 3}", 1) for i, text in enumerate(good)]
    rows += [(i, "".join(draw.choice("#%&*$@^~|<>{}") for _ in range(900)), "en", "s0", 0) for i in range(200, 210)]
    rows += [(300, good[5], "en", "s1", None), (301, " ".join(copied), None, None, None), (302, None, "en", "s0", None), (303, "", None, "s2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    labels = docs.where("quality is not null").select("doc_id", "quality", F.lit(0).alias("toxic"))
    # Columns that stages use themselves.
    docs = docs.drop("quality").withColumns({"position": F.lit("mine"), "size": F.lit(1), "keep": F.lit(False), "component_id": F.lit(7)})
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, folder)
    taken = found.collect()
    ids = {row.doc_id for row in taken}
    assert not ids & set(range(200, 210)), "junk goes"
    assert not ids & {300, 301}, "one of each group of copies stays"
    assert ids <= set(range(120)) and len(ids) > 60
    assert [row.position for row in taken] == sorted(row.position for row in taken)
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert all(row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest() for row in taken)
    decoded = bpe.decode(found, queries.ranks()).select("doc_id", F.col("decoded").cast("string").alias("text")).collect()
    assert all(row.text == texts[row.doc_id] for row in decoded)
    before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert stage(spark, before, folder).columns == docs.columns
