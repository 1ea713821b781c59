"""The toxicity grammar on made-up texts, and its accuracy on held-out labels."""

import os

from pyspark.sql import functions as F

from stancewatch.llm import queries, toxicity

GRAMMAR = toxicity.Grammar({"idiot": 6.0, "fool*": 6.0}, {said: toxicity.prior(said) for said in toxicity.READINGS}, level=-2.0)


def test_clauses_are_read_as_a_whole():
    read = toxicity.clause_reader(GRAMMAR)
    assert read("You are an IDIOT.") == [("aimed insult", 6.0)]
    assert read("What an idiot") == [("insult", 6.0)]
    assert read("He is not an idiot") == [("aimed insult negated", 6.0)]
    assert read("He is not here; idiot") == [("insult", 6.0)]
    assert read("an idiot, they said") == [("insult", 6.0)]
    assert read("the paper called it an idiot plan") == [("insult reported", 6.0)]
    assert read("I will kill you") == [("threat", 0.0)]
    assert read("They kill time") == [("threat", 0.0)]
    assert read("kill the process") == read("") == read("idiotic") == []
    assert read("fooled again") == [("insult", 6.0)]
    scores = [toxicity.text_score(GRAMMAR, read(text)) for text in ("fine", "not an idiot", "an idiot", "you idiot")]
    assert scores[0] == scores[1] < 0.5 < scores[2] < scores[3]


def test_insults_are_learned_from_labels(spark):
    fillers = [f"w{i}" for i in range(400)]
    texts = [(i, f"{fillers[i]} {'grubbed' if i % 2 else 'grubber'} {fillers[-i]} end" if i < 60 else f"{fillers[i]} {fillers[-i]} end") for i in range(300)]
    docs = spark.createDataFrame([*texts, (None, "x"), (1, None), (5, "")], "doc_id long, text string")
    docs = docs.withColumn("toxic", F.lit("clashes"))
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(300)] + [(None, 1), (7, None), (999, 1)], "doc_id long, toxic int")
    grammar = toxicity.learn(docs, labels)
    assert "grub*" in grammar.insults and "end" not in grammar.insults
    assert not any(word.startswith("w") for word in grammar.insults)
    asked = spark.createDataFrame([(1, "a grubbing"), (2, "a w3"), (3, None), (4, "")], "doc_id long, text string")
    scores = [row.score for row in toxicity.score(asked, grammar).orderBy("doc_id").collect()]
    assert scores[0] >= 0.7 and scores[1] == scores[2] == scores[3] < 0.3
    assert toxicity.score(asked.limit(0), toxicity.learn(docs.limit(0), labels.limit(0))).count() == 0


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [row.predicted for row in rows if row.toxic]
    clean = [row.predicted for row in rows if not row.toxic]
    assert len(toxic) > 50 and sum(toxic) >= 0.8 * len(toxic)
    assert sum(clean) <= 0.01 * len(clean)
