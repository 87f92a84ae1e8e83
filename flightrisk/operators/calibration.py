"""Scores read as frequencies: how often flights with such a score were hit.

Models are trained with both classes weighted equally, so their scores rank
risk but are no frequencies. Isotonic regression learns from flights since flown
the never-falling curve that fits the observed outcomes best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_curves(pairs: DataFrame, outcomes: Sequence[str]) -> dict[str, IsotonicRegressionModel]:
    """The curve of each outcome that has pairs (``outcome``, ``probability``, ``label`` 0 or 1).

    Pairs are reduced to one weighted row per distinct score first, which gives
    the same curve. Spark pools scores that break the order inside each range
    of scores and then across the ranges.
    """
    cells = pairs.where(F.col("label").isin(0, 1) & F.col("probability").isNotNull()).groupBy(
        "outcome", "probability").agg(F.avg("label").alias("rate"), F.count(F.lit(1)).cast("double").alias("pairs"))
    # Read once for each outcome.
    cells = cells.persist()
    try:
        present = {r["outcome"] for r in cells.select("outcome").distinct().collect()}
        regression = IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="pairs")
        return {o: regression.fit(cells.where(F.col("outcome") == o)) for o in outcomes if o in present}
    finally:
        cells.unpersist()


def apply_curves(scores: DataFrame, curves: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """Add ``event_rate``: the outcome's curve at ``probability``.

    The curve is straight between neighbouring observed scores and level beyond
    them. A row without a score, or of an outcome without a curve, gets null.
    """
    # The curves don't take nulls; such rows are masked below.
    rows, rate = scores.withColumn("_score", F.coalesce("probability", F.lit(0.0))), F.lit(None).cast("double")
    for outcome, curve in curves.items():
        name = f"_rate_{outcome}"
        rows = curve.setFeaturesCol("_score").setPredictionCol(name).transform(rows)
        rate = F.when(F.col("outcome") == outcome, F.col(name)).otherwise(rate)
    return rows.select(*scores.columns, F.when(F.col("probability").isNotNull(), rate).alias("event_rate"))
