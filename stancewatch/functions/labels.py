"""Stance labels and the objectivity filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVES = "post approves of candidate"
DISAPPROVES = "post disapproves of candidate"
POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"
SUBJECTIVITY_CUT = 0.5


def is_counted(polarity: Column, subjectivity: Column, below: float = SUBJECTIVITY_CUT) -> Column:
    """Non-zero polarity and subjectivity strictly under the cut; null is false."""
    return F.coalesce((polarity != 0) & (subjectivity < F.lit(below)), F.lit(False))


def stance(polarity: Column) -> Column:
    return F.when(polarity > 0, F.lit(APPROVES)).otherwise(F.lit(DISAPPROVES))


def stance_sign(polarity: Column) -> Column:
    return F.when(polarity > 0, F.lit(1)).otherwise(F.lit(-1))


def label_polarity(polarity: Column) -> Column:
    """'Positive' above 0, 'Negative' below 0, 'Neutral' at exactly 0."""
    return (
        F.when(polarity > 0, F.lit(POSITIVE))
        .when(polarity < 0, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def binarize_label(label: Column) -> Column:
    """1 for exactly 'Positive', else 0 (null included)."""
    return F.when(label.eqNullSafe(F.lit(POSITIVE)), F.lit(1)).otherwise(F.lit(0))


def is_evaluable(polarity: Column, subjectivity: Column, truth: Column, below: float = SUBJECTIVITY_CUT) -> Column:
    """Counted by the objectivity filter and not labeled exactly 'Neutral'."""
    return is_counted(polarity, subjectivity, below) & ~truth.eqNullSafe(F.lit(NEUTRAL))
