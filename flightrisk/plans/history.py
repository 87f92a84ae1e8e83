"""Queries over the raw on-time history, the 2020 schedule and the airport list."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import weather_label
from ..functions.text import date_from_parts as date_from_parts_expr
from ..functions.text import normalise_code, parse_date_prefix, text_to_int
from ..operators import cleaning, merging
from ..session import shared_dir
from ..sources import stored
from ..sources.raw import read_table
from ..spec import INT_COLUMNS

# Point in time of the reproducible-retraining view when none is given.
DEFAULT_AS_OF = dt.datetime(2018, 1, 1, 0, 0, 0)


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_history")


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_records(raw_history(spark, data_dir))


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    # One shuffle: the newest-delivery filter also removes exact repeats.
    return merging.merge_history(cleaning.valid_records(raw_history(spark, data_dir)))


def ingest_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the cleaned history table and the quarantine table of rejected rows
    under ``root``, and read the cleaned table back."""
    root = root or f"{shared_dir(spark)}/history-{uuid.uuid4().hex}"
    stored.ingest(raw_history(spark, data_dir), f"{root}/history", f"{root}/quarantine")
    return stored.read_history(spark, f"{root}/history")


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history rows that fail validation, with the reason, for quarantine."""
    return cleaning.rejected_records(raw_history(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric history columns typed as int, one row per raw row."""
    raw = raw_history(spark, data_dir).select("source_file", *INT_COLUMNS)
    return cleaning.cast_columns(raw, INT_COLUMNS)


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight dates of the compact layout built from year, month and day text."""
    raw = read_table(spark, data_dir, "ontime_compact")
    return raw.select(
        "year", "month", "day_of_month",
        date_from_parts_expr(text_to_int("year"), text_to_int("month"),
                             text_to_int("day_of_month")).alias("date"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range bounds typed into the lookup form, parsed from their first ten characters."""
    req = read_table(spark, data_dir, "risk_requests")
    return req.select("request_id", parse_date_prefix("start_date").alias("start"),
                      parse_date_prefix("end_date").alias("end"))


def load_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2020 schedule to score, typed like the history, with no label filter."""
    return cleaning.clean_records(read_table(spark, data_dir, "target_flights"))


def load_compact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrower export layout with a built flight date and airport codes."""
    return cleaning.clean_compact(read_table(spark, data_dir, "ontime_compact"),
                                  read_table(spark, data_dir, "airports"))


def upsert_history_redeliveries(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the history into a stored table by flight key, where each flight
    keeps its newest delivery, and read it back."""
    table = table or f"{shared_dir(spark)}/merged-{uuid.uuid4().hex}"
    stored.merge_into_history(spark, cleaning.valid_records(raw_history(spark, data_dir)), table)
    return stored.read_merged_history(spark, table)


def history_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The merged history as it stood at ``as_of``, for reproducible retraining."""
    raw = raw_history(spark, data_dir).where(F.col("loaded_at") <= F.lit(as_of))
    return merging.merge_history(cleaning.valid_records(raw))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, repeats, rejected, late and unlabelled rows."""
    return cleaning.quality_report(raw_history(spark, data_dir))


def label_rates_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay, cancellation and weather-delay rates per carrier and month,
    over the merged history (one row per flight)."""
    merged = merged_history(spark, data_dir)
    return (merged.groupBy(normalise_code("op_unique_carrier").alias("carrier"), "month")
                  .agg(F.count(F.lit(1)).alias("flights"),
                       F.avg("arr_del15").alias("delay_rate"),
                       F.avg("cancelled").alias("cancel_rate"),
                       F.avg(weather_label()).alias("weather_rate")))


def route_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and cancellation rates per origin and destination, over the merged history."""
    merged = merged_history(spark, data_dir)
    return (merged.groupBy("origin", "dest")
                  .agg(F.count(F.lit(1)).alias("flights"),
                       F.avg("arr_del15").alias("delay_rate"),
                       F.avg("cancelled").alias("cancel_rate")))


def distinct_itineraries_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct flight legs per carrier and year (HyperLogLog++
    sketches merged across tasks; a null origin counts as a value)."""
    cleaned = cleaned_history(spark, data_dir)
    leg = F.struct("op_carrier_fl_num", "origin", "dest")
    return (cleaned.groupBy("op_unique_carrier", "year")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.approx_count_distinct(leg, rsd).cast("bigint").alias("legs_approx")))


def target_itineraries_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled 2020 itineraries never flown in the cleaned history."""
    legs = ["op_unique_carrier", "op_carrier_fl_num", "origin", "dest"]
    known = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    target = (load_target(spark, data_dir).where(known)
              .groupBy(*legs).agg(F.count(F.lit(1)).alias("target_rows")))
    # Removing exact repeats cannot change which legs were flown, so the legs
    # come straight from the valid raw rows (text columns are kept as typed)
    # and the distinct shrinks them to a few rows per task before the shuffle.
    raw = raw_history(spark, data_dir)
    flown = raw.where(cleaning.is_valid_row() & known).select(*legs).distinct()
    # Null-safe equality: a leg typed without a carrier still matches itself.
    cond = [target[c].eqNullSafe(flown[c]) for c in legs]
    return target.join(flown, cond, "left_anti").select(*legs, "target_rows")


def airport_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by two or more airport ids, with the ids and names in id order."""
    airports = read_table(spark, data_dir, "airports")
    grouped = (airports.groupBy("code")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.array_sort(F.collect_list(F.struct("airport_id", "airport_name"))).alias("_a")))
    return (grouped.where(F.col("_n") >= 2)
                   .select("code",
                           F.transform("_a", lambda s: s["airport_id"]).alias("airport_ids"),
                           F.transform("_a", lambda s: s["airport_name"]).alias("names")))
