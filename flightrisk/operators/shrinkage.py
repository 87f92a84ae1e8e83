"""Event rates of groups with few rows, moved towards the overall rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smoothed_rates(counts: DataFrame, family: str) -> DataFrame:
    """Add ``event_rate`` and ``smoothed_rate`` to groups counted as ``known`` rows with ``events`` among them.

    A rate from few rows says little, so each group's rate is drawn towards the
    overall rate of its ``family`` (a column with few values, such as the outcome). How strongly follows from the
    family itself: ``rho``, the part of the variance that lies between its groups, is
    estimated by moments. If groups differ no more than chance makes them, all of them
    get the overall rate; the more they differ, and the more rows a group has, the
    closer it stays to its own rate.

    A group without known rows has no ``event_rate`` and gets the overall rate. A
    family without any known row has neither.
    """
    n, k = F.col("known"), F.col("events")
    family_sums = counts.where(n > 0).groupBy(family).agg(
        F.count(F.lit(1)).alias("_groups"),
        F.sum(n).cast("double").alias("_n"),
        F.sum(k).cast("double").alias("_k"),
        F.sum(n.cast("double") * n).alias("_nn"),
        F.sum(k.cast("double") * k / n).alias("_kk"))
    overall = F.col("_k") / F.col("_n")
    chance = overall * (1 - overall)
    between = F.col("_kk") - F.col("_k") * overall - chance * (F.col("_groups") - 1)
    most = chance * (F.col("_n") - F.col("_nn") / F.col("_n") - (F.col("_groups") - 1))
    rho = F.when(most > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), between / most))).otherwise(0.0)
    moments = family_sums.select(family, overall.alias("_overall"), rho.alias("_rho"))
    own, rest = F.col("_rho"), 1 - F.col("_rho")
    smoothed = F.coalesce(F.try_divide(k * own + F.col("_overall") * rest, n * own + rest), F.col("_overall"))
    return counts.join(moments, family, "left").select(
        *counts.columns, F.try_divide(k.cast("double"), n).alias("event_rate"), smoothed.alias("smoothed_rate"))
