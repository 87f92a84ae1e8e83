"""Delivered versions of flight records, and what was published while each was valid.

A flight's record is delivered again when its outcome is corrected. Each
delivery is valid until the next one, so what was known at any time can be told,
and a published score can be read beside the record that it was made from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import FLIGHT_KEY
from .merging import RECORD_TIEBREAK, by_flight, newest_per_key

VERSION_COLUMNS = (*FLIGHT_KEY, "valid_from", "valid_to", *RECORD_TIEBREAK)

# Columns of published scores that name a flight, in the order of FLIGHT_KEY.
SCORE_KEY = ("date", "carrier", "flight_num", "origin_airport")


def record_versions(cleaned: DataFrame) -> DataFrame:
    """One row per flight and load time, valid from then until the flight's next one.

    Rows of a flight with equal load times are one version: the row that
    ``merge_history`` would keep. The newest version has no ``valid_to``. Rows
    without an origin are left out.
    """
    # Dealt out once: all versions of a flight are together for both steps.
    kept = newest_per_key(by_flight(cleaned), [*FLIGHT_KEY, "loaded_at"], "loaded_at", RECORD_TIEBREAK)
    following = F.lead("loaded_at").over(Window.partitionBy(*FLIGHT_KEY).orderBy("loaded_at"))
    return kept.withColumns({"valid_from": F.col("loaded_at"), "valid_to": following}).select(*VERSION_COLUMNS)


def valid_at(versions: DataFrame, moment) -> DataFrame:
    """The versions that were valid at ``moment``: at most one per flight."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def count_scores(versions: DataFrame, published: DataFrame) -> DataFrame:
    """Add ``scores``: distinct published rows of the flight scored while the version was valid.

    Scores are first counted per flight and time, so repeated rows and many
    outcomes shrink before they meet the versions. A null in a flight's key
    matches no score.
    """
    scored = published.distinct().groupBy(*SCORE_KEY, "scored_at").agg(F.count(F.lit(1)).alias("_n"))
    v, s = versions.select(*FLIGHT_KEY, "valid_from", "valid_to").alias("v"), scored.alias("s")
    flight = [F.col(f"v.{a}") == F.col(f"s.{b}") for a, b in zip(FLIGHT_KEY, SCORE_KEY, strict=True)]
    while_valid = (F.col("s.scored_at") >= F.col("v.valid_from")) & (
        F.col("v.valid_to").isNull() | (F.col("s.scored_at") < F.col("v.valid_to")))
    version = [*FLIGHT_KEY, "valid_from"]
    counts = v.join(s, [*flight, while_valid]).groupBy(*[F.col(f"v.{c}") for c in version]).agg(
        F.sum("_n").alias("scores"))
    return versions.join(counts, version, "left").select(
        *versions.columns, F.coalesce("scores", F.lit(0)).cast("bigint").alias("scores"))
