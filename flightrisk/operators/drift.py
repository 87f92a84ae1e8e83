"""How far one table's values have moved from another's, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_drift(history: DataFrame, schedule: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the total variation distance between its value shares in both tables.

    Values are compared as exact text, and null is one more value. ``distance``
    is half the sum of the absolute differences between shares;
    ``unseen_share`` is the share of ``schedule`` rows whose value no ``history`` row
    has. Both are null if either table is empty. There is one row per column.

    Both tables are counted in one aggregation, so a common value leaves each
    task once. The sums are whole numbers, and each figure is rounded only once.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        per_column = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                               for c in columns])
        return df.select(F.explode(per_column).alias("_v")).select("_v.*", F.lit(side).alias("_side"))

    counts = values(history, 0).union(values(schedule, 1)).groupBy("feature", "value").agg(
        F.count_if(F.col("_side") == 0).alias("_h"), F.count_if(F.col("_side") == 1).alias("_s"))
    totals = counts.groupBy("feature").agg(F.sum("_h").alias("_all_h"), F.sum("_s").alias("_all_s"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    moved = F.abs(whole("_h") * whole("_all_s") - whole("_s") * whole("_all_h"))
    unseen = F.when(F.col("_h") == 0, whole("_s") * whole("_all_h")).otherwise(0)
    sums = counts.join(totals, "feature").groupBy("feature", "_all_h", "_all_s").agg(
        F.count_if(F.col("_h") > 0).alias("history_values"), F.count_if(F.col("_s") > 0).alias("schedule_values"),
        F.sum(moved).alias("_moved"), F.sum(unseen).alias("_unseen"))
    every = history.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    rows = F.col("_all_h").cast("double") * F.col("_all_s")
    return every.join(sums, "feature", "left").select(
        "feature",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("history_values", "schedule_values")],
        F.try_divide(F.col("_moved").cast("double") / 2, rows).alias("distance"),
        F.try_divide(F.col("_unseen").cast("double"), rows).alias("unseen_share"))
