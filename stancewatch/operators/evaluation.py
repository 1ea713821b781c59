"""Measuring the lexicon scorer against hand-labeled texts.

All metrics are distributed counts.  The only unpartitioned windows run over
tables whose size is bounded by the score domain, not by the data: ROC points
of hard predictions (at most three rows), polarity thresholds (polarity has
four decimal places, so at most 20,001 distinct values) and the parameter
grids of the sweeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancewatch.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    binarize_label,
    is_evaluable,
    label_polarity,
)
from stancewatch.functions.numeric import rounded_ratio, safe_share
from stancewatch.operators.common import attach_row
from stancewatch.operators.scoring import with_scores
from stancewatch.session import checkpoint_dir

THREE_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


def drop_last_row(sample: DataFrame) -> DataFrame:
    """All rows but the one with the highest ``row_id`` (the sheet's closing
    note).  The maximum is a one-row aggregate, broadcast into an anti join."""
    last = sample.agg(F.max("row_id").alias("row_id"))
    return sample.join(F.broadcast(last), "row_id", "left_anti")


def label_predictions(sample: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Every labeled text but the note, scored, with its predicted stance next
    to the hand label and whether it enters the accuracy figures."""
    scored = with_scores(drop_last_row(sample), "row_id", "text", lexicon, modifiers)
    return scored.select(
        "row_id",
        "polarity",
        "subjectivity",
        label_polarity(F.col("polarity")).alias("pred_label"),
        "correct_sentiment",
        is_evaluable(F.col("polarity"), F.col("subjectivity"), F.col("correct_sentiment")).alias("evaluable"),
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """One row: evaluable rows, accuracy (exact label match), accuracy to two
    places (halves away from zero) and the AUC of the hard predictions."""
    ev = predictions.where("evaluable")
    y = binarize_label(F.col("correct_sentiment"))
    p = binarize_label(F.col("pred_label"))
    counts = ev.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("pred_label") == F.col("correct_sentiment"), F.lit(1))).alias("correct"),
        F.count(F.when((y == 1) & (p == 1), F.lit(1))).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), F.lit(1))).alias("fp"),
        F.count(F.when(y == 1, F.lit(1))).alias("pos"),
        F.count(F.when(y == 0, F.lit(1))).alias("neg"),
    )
    tpr = safe_share(F.col("tp"), F.col("pos"))
    fpr = safe_share(F.col("fp"), F.col("neg"))
    return counts.select(
        "n",
        safe_share(F.col("correct"), F.col("n")).alias("accuracy"),
        F.when(F.col("n") > 0, rounded_ratio(F.col("correct"), F.col("n"), 2)).alias("accuracy_2dp"),
        F.when((F.col("pos") > 0) & (F.col("neg") > 0), (tpr + F.lit(1.0) - fpr) / F.lit(2.0)).alias("auc"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts of hand label against predicted stance over evaluable rows;
    labels as written, null included, absent cells omitted."""
    return (
        predictions.where("evaluable")
        .groupBy("correct_sentiment", "pred_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _roc(scored: DataFrame, score: str) -> DataFrame:
    """Cumulative true and false positives per distinct score, high to low,
    with class totals; a step-0 origin row comes first.

    The counts per score are stored, since the curve reads them three times;
    the texts are scored once."""
    checkpoint_dir(scored.sparkSession)
    per_value = scored.groupBy(score).agg(
        F.count(F.when(F.col("y") == 1, F.lit(1))).alias("pos_here"),
        F.count(F.when(F.col("y") == 0, F.lit(1))).alias("neg_here"),
    ).checkpoint(eager=True)
    totals = per_value.agg(
        F.coalesce(F.sum("pos_here"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg_here"), F.lit(0)).alias("N")
    )
    down = Window.orderBy(F.col(score).desc())
    running = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = per_value.select(
        F.row_number().over(down).cast("int").alias("step"),
        F.col(score).alias("threshold"),
        F.sum("pos_here").over(running).alias("tp"),
        F.sum("neg_here").over(running).alias("fp"),
    )
    origin = totals.select(
        F.lit(0).cast("int").alias("step"),
        F.lit(None).cast(scored.schema[score].dataType).alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
    )
    curve = origin.unionByName(points)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return attach_row(curve, totals).select(
        "step",
        "threshold",
        "tp",
        "fp",
        F.when(both, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(both, F.col("fp") / F.col("N")).alias("fpr"),
        "P",
        "N",
    )


def _evaluable_with_y(predictions: DataFrame) -> DataFrame:
    return predictions.where("evaluable").withColumn("y", binarize_label(F.col("correct_sentiment")))


def roc_points(predictions: DataFrame) -> DataFrame:
    """ROC points of the hard positive/negative predictions: the origin,
    then one point per distinct prediction value from high to low."""
    scored = _evaluable_with_y(predictions).withColumn("p", binarize_label(F.col("pred_label")))
    return _roc(scored, "p").select("step", F.col("threshold").cast("int"), "fpr", "tpr")


def _trapezoid(curve: DataFrame) -> Column:
    """Column expression summed over a curve with lagged rates."""
    return (F.col("fpr") - F.col("prev_fpr")) * (F.col("tpr") + F.col("prev_tpr")) / F.lit(2.0)


def _area(curve: DataFrame) -> DataFrame:
    order = Window.orderBy("step")
    lagged = curve.withColumn("prev_fpr", F.lag("fpr").over(order)).withColumn("prev_tpr", F.lag("tpr").over(order))
    return lagged.agg(
        F.when(
            F.count(F.when(F.col("fpr").isNull() | F.col("tpr").isNull(), F.lit(1))) == 0,
            F.coalesce(F.sum(_trapezoid(lagged)), F.lit(0.0)),
        ).alias("auc")
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Trapezoid area under the hard-prediction ROC points; null when any
    rate is null."""
    return _area(roc_points(predictions))


def roc_curve_by_polarity(predictions: DataFrame) -> DataFrame:
    """ROC curve with the continuous polarity as the score; tied polarities
    move together as one point."""
    return _roc(_evaluable_with_y(predictions), "polarity").select("step", "threshold", "tp", "fp", "tpr", "fpr")


def auc_by_polarity(predictions: DataFrame) -> DataFrame:
    """Area under the polarity-scored ROC curve, with the class sizes."""
    curve = _roc(_evaluable_with_y(predictions), "polarity")
    area = _area(curve.select("step", "tpr", "fpr"))
    sizes = curve.where(F.col("step") == 0).select(F.col("P").alias("n_pos"), F.col("N").alias("n_neg"))
    return attach_row(area, sizes).select("auc", "n_pos", "n_neg")


def _grid(spark: SparkSession, name: str, values: list[float]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def subjectivity_cut_sweep(predictions: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Evaluable size and accuracy as the subjectivity cut moves over a grid
    (default 0.1 to 1.0); at 0.5 it equals the classifier evaluation."""
    cuts = cuts or [i / 10 for i in range(1, 11)]
    spark = predictions.sparkSession
    grid = _grid(spark, "cut", cuts)
    cut_array = F.array(*[F.lit(c) for c in cuts])
    rows = predictions.where(
        (F.col("polarity") != 0) & ~F.col("correct_sentiment").eqNullSafe(F.lit(NEUTRAL))
    ).select(
        F.explode(F.filter(cut_array, lambda c: F.col("subjectivity") < c)).alias("cut"),
        (F.col("pred_label") == F.col("correct_sentiment")).alias("right"),
    )
    per_cut = rows.groupBy("cut").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("right"), F.lit(1))).alias("correct")
    )
    return (
        grid.join(F.broadcast(per_cut), "cut", "left")
        .fillna(0, ["n", "correct"])
        .select("cut", "n", safe_share(F.col("correct"), F.col("n")).alias("accuracy"))
    )


def neutral_band_sweep(predictions: DataFrame, bands: list[float] | None = None) -> DataFrame:
    """Three-way accuracy when polarities within a band around zero are
    called neutral, over a grid of band widths (default 0.00 to 0.50 by
    0.05); ``best`` marks the most accurate band, the smallest on ties."""
    bands = bands if bands is not None else [i / 20 for i in range(0, 11)]
    spark = predictions.sparkSession
    grid = _grid(spark, "band", bands)
    rows = predictions.where(F.col("correct_sentiment").isin(*THREE_LABELS)).select(
        F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"), "polarity", "correct_sentiment"
    )
    pred = F.when(F.abs("polarity") <= F.col("band"), F.lit(NEUTRAL)).otherwise(label_polarity(F.col("polarity")))
    per_band = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pred == F.col("correct_sentiment"), F.lit(1))).alias("correct"),
    )
    scored = (
        grid.join(F.broadcast(per_band), "band", "left")
        .fillna(0, ["n", "correct"])
        .withColumn("accuracy", safe_share(F.col("correct"), F.col("n")))
    )
    ranking = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("band").asc())
    return scored.select(
        "band",
        "n",
        "accuracy",
        ((F.row_number().over(ranking) == 1) & F.col("accuracy").isNotNull()).alias("best"),
    )


def label_conflicts(sample: DataFrame) -> DataFrame:
    """Texts labeled on more than one row (the note excluded), their distinct
    labels and whether those disagree.  Exact text, nulls ignored."""
    rows = drop_last_row(sample).where(F.col("text").isNotNull())
    return (
        rows.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("correct_sentiment")).alias("labels"),
        )
        .where(F.col("n_rows") >= 2)
        .select("text", "n_rows", "labels", (F.size("labels") > 1).alias("conflict"))
    )
