"""Newest-wins merges: re-delivered flights, scoring runs, point-in-time views.

Each keeps one row per key, chosen by a version column (load time or run
id), with ``row_number() = 1`` over a window partitioned by the key. For
scores, Spark runs that filter as a group limit on the map side too, so every
task ships at most one row per key. Flight records are dealt out by flight
first (see ``by_flight``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import CLEAN_COLUMNS, FLIGHT_KEY, SCORED_FLIGHT_KEY

MERGED_HISTORY_COLUMNS = FLIGHT_KEY + tuple(c for c in CLEAN_COLUMNS if c not in FLIGHT_KEY)

PUBLISHED_COLUMNS = (
    "outcome", "date", "carrier", "flight_num", "origin_airport", "destination_airport",
    "run_id", "scored_at", "year", "month", "day_of_month", "day_of_week",
    "weather_delay", "arrival_delay", "cancelled", "prediction", "probability",
)


def newest_per_key(df: DataFrame, key: Sequence[str], version: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    ``tiebreak`` columns order rows tied on the version, so the choice never
    depends on partitioning.
    """
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def by_flight(records: DataFrame) -> DataFrame:
    """Flight records that have an origin, dealt out by flight.

    A narrow, well compressed file part holds many millions of records, and a
    task that orders them before the shuffle keeps them all in memory. Dealt out
    first, they are ordered in parts of bounded size. Few flights are delivered more
    than once, so ordering them earlier would hardly shrink the shuffle.
    """
    return records.where(F.col("origin").isNotNull()).repartition(*FLIGHT_KEY)


RECORD_TIEBREAK = tuple(c for c in MERGED_HISTORY_COLUMNS if c not in FLIGHT_KEY and c != "loaded_at")


def merge_history(cleaned: DataFrame, existing: DataFrame | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Merge cleaned history rows (and an existing merged table) by flight key;
    the most recently delivered record of each flight wins.

    Rows without an origin cannot be keyed and are left out. Merging the same
    rows again changes nothing. ``extra`` columns are kept too and decide
    last between rows that agree in all others, the greatest value first.
    """
    columns = [*MERGED_HISTORY_COLUMNS, *extra]
    rows = cleaned.select(*columns)
    if existing is not None:
        rows = rows.unionByName(existing.select(*columns))
    return newest_per_key(by_flight(rows), FLIGHT_KEY, "loaded_at", [*RECORD_TIEBREAK, *extra]).select(*columns)


def history_as_of(cleaned: DataFrame, as_of) -> DataFrame:
    """The merged history as it stood at ``as_of``: later deliveries ignored.

    The load-time filter sits under the merge, so it reaches the file scan.
    """
    return merge_history(cleaned.where(F.col("loaded_at") <= F.lit(as_of)))


SCORE_TIEBREAK = ("scored_at", "probability", "prediction", "year", "month", "day_of_month",
                  "day_of_week", "weather_delay", "arrival_delay", "cancelled")


def latest_scores(published: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per outcome and scheduled flight: the score of the newest run.

    Exact repeats count once; a run that did not rescore a flight leaves its
    older score in place. Rows of one flight and run that differ are ordered
    by the other columns, descending with nulls last, so a row with a score
    wins over one without.
    """
    rows = published.select(*PUBLISHED_COLUMNS)
    if existing is not None:
        rows = rows.unionByName(existing.select(*PUBLISHED_COLUMNS))
    return newest_per_key(rows, SCORED_FLIGHT_KEY, "run_id", SCORE_TIEBREAK).select(*PUBLISHED_COLUMNS)


def run_changes(published: DataFrame) -> DataFrame:
    """Newest score of each flight next to the score of the run before it.

    Only flights scored by two or more distinct runs are returned. Each run
    contributes one row per flight, chosen as in ``latest_scores``; that
    choice keeps one row per flight and run in every task before the
    shuffle, so repeated copies never pile up in one reducer.
    """
    key = list(SCORED_FLIGHT_KEY)
    rows = published.select(*PUBLISHED_COLUMNS)
    per_run = newest_per_key(rows, key + ["run_id"], "scored_at", SCORE_TIEBREAK[1:])
    w = Window.partitionBy(*key).orderBy(F.col("run_id").desc())
    ranked = per_run.select(
        *key,
        F.row_number().over(w).alias("_rank"),
        F.col("run_id").alias("run_id_new"),
        F.lead("run_id").over(w).alias("run_id_old"),
        F.col("probability").alias("probability_new"),
        F.lead("probability").over(w).alias("probability_old"),
    )
    return (ranked.where((F.col("_rank") == 1) & F.col("run_id_old").isNotNull())
                  .select(*key, "run_id_new", "run_id_old", "probability_new", "probability_old",
                          (F.col("probability_new") - F.col("probability_old")).alias("change")))
