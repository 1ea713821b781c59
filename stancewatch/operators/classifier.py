"""A learned stance classifier, as an alternative to the lexicon scorer.

Texts are tokenized the same way as for scoring, hashed into term counts
(no vocabulary to collect on the driver), weighted by inverse document
frequency and fed to a multinomial logistic regression, all with Spark ML,
so training and prediction are distributed and deterministic for a given
input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancewatch.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from stancewatch.functions.text import tokens
from stancewatch.operators.evaluation import drop_last_row

LABELS = (POSITIVE, NEGATIVE, NEUTRAL)
HASH_FEATURES = 1 << 16
HOLD_OUT_EVERY = 5


def usable_rows(sample: DataFrame) -> DataFrame:
    """Sample rows (the note excluded) labeled exactly with one of the three
    stances, with their tokens."""
    return (
        drop_last_row(sample)
        .where(F.col("correct_sentiment").isin(*LABELS))
        .withColumn("words", F.coalesce(tokens(F.col("text")), F.array().cast("array<string>")))
    )


def split_held_out(rows: DataFrame, every: int = HOLD_OUT_EVERY) -> tuple[DataFrame, DataFrame]:
    """Training rows and held-out rows (``row_id`` divisible by ``every``)."""
    held = (F.col("row_id") % every) == 0
    return rows.where(~held), rows.where(held)


def stance_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="correct_sentiment", outputCol="label", stringOrderType="alphabetAsc"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=1),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                family="multinomial",
                regParam=reg_param,
                elasticNetParam=0.0,
                maxIter=max_iter,
            ),
        ]
    )


def train_and_predict(sample: DataFrame) -> DataFrame:
    """Train on the usable rows outside the hold-out and predict the stance
    of every held-out row."""
    train, test = split_held_out(usable_rows(sample))
    model = stance_pipeline().fit(train)
    labels = model.stages[0].labelsArray[0]
    predicted = model.transform(test)
    to_label = IndexToString(inputCol="prediction", outputCol="pred_label", labels=list(labels))
    return to_label.transform(predicted).select("row_id", "pred_label")
