"""Queries over flight records: their versions, their past and how it changed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import label_for
from ..operators import cleaning, drift, merging, shifts, shrinkage, versions
from ..session import shared_dir
from ..sources import stored
from ..sources.raw import read_table
from ..spec import FLIGHT_FEATURES, OUTCOMES
from . import history


def flight_record_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store every delivered version of a flight's record with the time it was valid,
    and count the scores published while it was."""
    table = table or f"{shared_dir(spark)}/versions-{uuid.uuid4().hex}"
    raw = history.raw_history(spark, data_dir).unionByName(read_table(spark, data_dir, "target_flights"))
    stored.keep_versions(spark, cleaning.valid_records(raw), table)
    return versions.count_scores(stored.read_versions(spark, table), read_table(spark, data_dir, "published_risk"))


REQUESTED = {"op_unique_carrier": "carrier_input", "op_carrier_fl_num": "flightnum_input",
             "origin": "origin_input", "dest": "destination_input"}


def _share_at(values: Column, tenths: int) -> Column:
    """The value at position ceil(n * tenths / 10) of a sorted array, null if it is empty."""
    return F.get(values, F.floor((F.size(values) * tenths + 9) / 10).cast("int") - 1)


def requested_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lookup request: how often its flight was late or cancelled, and by how many minutes.

    Only records of requested flights are merged. One itinerary has at most one
    flight a day, which bounds the minutes that are sorted together.
    """
    requests = read_table(spark, data_dir, "risk_requests").select(
        "request_id", *[F.col(typed).alias(c) for c, typed in REQUESTED.items()])
    wanted = requests.select(*list(REQUESTED)[:3]).dropna().distinct()
    records = cleaning.valid_records(history.raw_history(spark, data_dir), extra=["arr_delay"])
    merged = merging.merge_history(records.join(wanted, wanted.columns, "left_semi"), extra=["arr_delay"])
    past = merged.groupBy(*REQUESTED).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("arr_del15").alias("delay_rate"),
        F.avg("cancelled").alias("cancel_rate"),
        F.sort_array(F.collect_list("arr_delay")).alias("_minutes"))
    return requests.join(past, list(REQUESTED), "left").select(
        "request_id", F.coalesce("flights", F.lit(0)).alias("flights"), "delay_rate", "cancel_rate",
        _share_at(F.col("_minutes"), 5).alias("median_minutes"), _share_at(F.col("_minutes"), 9).alias("p90_minutes"))


def schedule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: how far the schedule to score has moved from the history."""
    return drift.feature_drift(history.cleaned_history(spark, data_dir), history.load_target(spark, data_dir),
                               FLIGHT_FEATURES.categorical)


def delay_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months at which a route's delay rate changed for good, season left aside:
    each route's stretches of one level, of which the last one is current."""
    return shifts.delay_levels(history.merged_history(spark, data_dir))


def smoothed_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and outcome: how often it happened, and that rate drawn towards the
    overall one, so that routes with few flights can be compared with busy ones."""
    per_outcome = [F.struct(F.lit(o).alias("outcome"), F.count(label_for(o)).alias("known"),
                            F.count_if(label_for(o) == 1).alias("events")) for o in OUTCOMES]
    counts = history.merged_history(spark, data_dir).groupBy("origin", "dest").agg(F.array(*per_outcome).alias("_o"))
    return shrinkage.smoothed_rates(counts.select("origin", "dest", F.inline("_o")), "outcome").select(
        "outcome", "origin", "dest", "known", "events", "event_rate", "smoothed_rate")
