"""Alerts for flights whose risk has risen above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import SCORED_FLIGHT_KEY
from .merging import newest_per_key

THRESHOLD = 0.5
ALERT_COLUMNS = (*SCORED_FLIGHT_KEY, "run_id", "probability", "previous_probability")


def risk_alerts(published: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per outcome, flight and run whose score exceeds ``threshold``, if the
    score of the run before it did not or there was none.

    A flight's score in a run is the one scored last, the greatest if several
    were scored then. Rows without a score are ignored.
    """
    key = list(SCORED_FLIGHT_KEY)
    scored = published.where(F.col("probability").isNotNull()).select(*key, "run_id", "scored_at", "probability")
    per_run = newest_per_key(scored, [*key, "run_id"], "scored_at", ["probability"])
    before = F.lag("probability").over(Window.partitionBy(*key).orderBy("run_id"))
    rows = per_run.withColumn("previous_probability", before)
    calm = F.coalesce(F.col("previous_probability") <= threshold, F.lit(True))
    return rows.where((F.col("probability") > threshold) & calm).select(*ALERT_COLUMNS)


def judge_runs(scores: DataFrame, known: DataFrame | None, threshold: float = THRESHOLD) -> DataFrame:
    """The alerts of newly arrived scores, given what is known of each flight so far.

    ``known`` holds each flight's newest run: its score and when it was scored, the score
    of the run before it, and whether it gave an alert. ``scores`` has the same
    key, ``run_id``, ``scored_at`` and ``probability``; rows of runs older than the
    flight's newest are left out. Returns one row per flight and run with ``is_alert``.
    ``is_new`` marks alerts that are new, have another score or no longer hold,
    and ``is_newest`` the rows that are to be known next time.
    """
    key = list(SCORED_FLIGHT_KEY)
    rows = scores.select(*key, "run_id", "scored_at", "probability")
    unknown = {"previous_probability": "double", "is_alert": "boolean"}
    rows = rows.withColumns({c: F.lit(None).cast(t) for c, t in unknown.items()} | {"_known": F.lit(False)})
    if known is not None:
        rows = rows.unionByName(known.select(*key, "run_id", "scored_at", "probability", *unknown, F.lit(True).alias("_known")))
    flight = Window.partitionBy(*key)
    newest = F.max(F.when(F.col("_known"), F.col("run_id"))).over(flight)
    rows = rows.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("run_id") >= F.col("_newest")))
    runs = rows.groupBy(*key, "run_id").agg(
        F.max(F.struct("scored_at", "probability")).alias("_score"), F.max("_known").alias("_known"),
        F.max(F.when(F.col("_known"), F.col("probability"))).alias("_was"),
        F.max("previous_probability").alias("_before"), F.coalesce(F.max("is_alert"), F.lit(False)).alias("_alerted"))
    runs = runs.select("*", "_score.*")
    in_order = flight.orderBy("run_id")
    previous = F.when(F.col("_known"), F.col("_before")).otherwise(F.lag("probability").over(in_order))
    runs = runs.withColumns({"previous_probability": previous, "is_newest": F.lead("run_id").over(in_order).isNull()})
    calm = F.coalesce(F.col("previous_probability") <= threshold, F.lit(True))
    runs = runs.withColumn("is_alert", (F.col("probability") > threshold) & calm)
    rescored = F.col("is_alert") & F.col("_alerted") & (F.col("probability") != F.col("_was"))
    return runs.select(*ALERT_COLUMNS, "scored_at", "is_alert", "is_newest",
                       ((F.col("is_alert") != F.col("_alerted")) | rescored).alias("is_new"))
