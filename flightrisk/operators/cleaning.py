"""Validation, typing and de-duplication of raw on-time records.

Raw exports arrive as text. A row is rejected when its flight date does not
parse or its flight number is not one to four digits; accepted rows are
typed (numbers truncated to int, the date parsed from its first ten
characters) while text columns keep their case, spaces and leading zeros.
A chunk of a file read twice yields exact repeated rows, which count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (date_from_parts, is_flight_number, parse_date_prefix,
                              text_to_int, text_to_long)
from ..spec import CLEAN_COLUMNS, INT_COLUMNS

TEXT_COLUMNS = ("op_unique_carrier", "op_carrier_fl_num", "origin", "dest")

# Two hashes of a whole raw row, 128 bits together, that tell rows apart.
ROW_ID = ("_row_hash", "_row_check")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the configured columns in the configured order (pruned at the scan)."""
    return df.select(*names)


def drop_unlabelled(df: DataFrame, responses: Sequence[str]) -> DataFrame:
    """Drop a row when any listed response is null; pass only the responses a
    model needs, so a missing value elsewhere never removes a row."""
    return df.dropna(subset=list(responses))


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position; a different number of names is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns: {list(names)}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, names: Sequence[str] = INT_COLUMNS) -> DataFrame:
    """Cast text columns in place to int; malformed values become null."""
    return df.withColumns({n: text_to_int(n) for n in names})


def reject_reason(fl_date: str = "fl_date", flight_num: str = "op_carrier_fl_num") -> Column:
    """Why a raw row fails validation: 'bad_date', 'bad_flight_number', both
    joined by a comma, or null for a valid row."""
    bad_date = parse_date_prefix(fl_date).isNull()
    bad_num = ~is_flight_number(flight_num)
    return F.concat_ws(",", F.when(bad_date, F.lit("bad_date")),
                       F.when(bad_num, F.lit("bad_flight_number")))


def is_valid_row(fl_date: str = "fl_date", flight_num: str = "op_carrier_fl_num") -> Column:
    return parse_date_prefix(fl_date).isNotNull() & is_flight_number(flight_num)


def with_row_id(raw: DataFrame) -> DataFrame:
    """Add ``ROW_ID``, hashed from all columns; a null differs from every value."""
    values = [F.col(c) for c in raw.columns]
    values += [v.isNull() for v in values]
    return raw.withColumns({ROW_ID[0]: F.xxhash64(*values), ROW_ID[1]: F.xxhash64(F.lit("check"), *values)})


def one_per_row_id(rows: DataFrame, *counts: Column) -> DataFrame:
    """One row of each ``ROW_ID``, with ``counts`` over its repeats; the id is dropped.

    Only the columns that are used afterwards are shuffled. Rows are dealt out by
    their id before they are grouped, so a task holds its share of the rows,
    however many the file part had that it was read from.
    """
    values = [F.first(c).alias(c) for c in rows.columns if c not in ROW_ID]
    return rows.repartition(ROW_ID[0]).groupBy(*ROW_ID).agg(*values, *counts).drop(*ROW_ID)


def typed(df: DataFrame, extra: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Raw text rows in the cleaned layout: ints, a parsed date, text kept as is.
    ``extra`` numeric columns that the layout leaves out follow as ints, and
    ``keep`` columns come first, unchanged."""
    return df.select(
        *keep,
        "source_file", "loaded_at",
        *[text_to_int(c).alias(c) for c in ("year", "month", "day_of_month", "day_of_week")],
        parse_date_prefix("fl_date").alias("fl_date"),
        *TEXT_COLUMNS,
        *[text_to_int(c).alias(c) for c in ("weather_delay", "arr_del15", "cancelled", *extra)],
    )


def clean_records(raw: DataFrame) -> DataFrame:
    """Validated, de-duplicated and typed rows of a raw history or schedule table.

    Exact repeats are told by the raw text, not by the typed values, so two
    rows that only type alike stay two rows. Invalid rows are filtered before
    the de-duplication shuffle, which carries typed rows and a hash of the text.
    """
    valid = with_row_id(raw).where(is_valid_row())
    return select_columns(one_per_row_id(typed(valid, keep=ROW_ID)), CLEAN_COLUMNS)


def valid_records(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Like ``clean_records`` with exact repeats kept, for steps that keep one row per key anyway."""
    return select_columns(typed(raw.where(is_valid_row()), extra), [*CLEAN_COLUMNS, *extra])


def rejected_records(raw: DataFrame) -> DataFrame:
    """Every raw row that fails validation, repeats included, with its reason."""
    reason = reject_reason()
    return (raw.select("source_file", "loaded_at", "fl_date", "op_carrier_fl_num",
                       reason.alias("reason"))
               .where(F.col("reason") != ""))


def file_month_start(source_file: str = "source_file") -> Column:
    """First day of the month named in a file name ending in YYYY_MM.csv."""
    pattern = r"([0-9]{4})_([0-9]{2})\.csv$"
    y = F.regexp_extract(F.col(source_file), pattern, 1).try_cast("int")
    m = F.regexp_extract(F.col(source_file), pattern, 2).try_cast("int")
    return date_from_parts(y, m, F.lit(1))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, exact repeats, rejected, late and unlabelled rows.

    Rows are first counted per distinct row, by a hash of the whole row, so the
    per-file step only sees distinct rows.
    """
    flags = with_row_id(raw).select(
        *ROW_ID, "source_file", "loaded_at",
        (~is_valid_row()).alias("_rejected"),
        (parse_date_prefix("fl_date") < file_month_start()).alias("_late"),
        text_to_int("arr_del15").isNull().alias("_no_label"),
    )
    per_row = one_per_row_id(flags, F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("source_file")
                 .agg(F.max("loaded_at").alias("loaded_at"),
                      F.sum("_n").alias("rows"),
                      (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
                      F.sum(F.when(F.col("_rejected"), F.col("_n")).otherwise(0)).alias("rejected_rows"),
                      F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).alias("late_rows"),
                      F.sum(F.when(F.col("_no_label"), F.col("_n")).otherwise(0)).alias("null_arr_del15"))
                 .select("source_file", "loaded_at",
                         *[F.col(c).cast("bigint").alias(c) for c in
                           ("rows", "repeated_rows", "rejected_rows", "late_rows", "null_arr_del15")]))


def clean_compact(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """The narrower export layout, typed, de-duplicated and given a flight date
    and airport codes.

    The airport list is a small reference table (a few hundred rows that do
    not grow with the flight data). It is joined plainly, so Spark ships it whole
    only while it is under the session's broadcast threshold; its ids are unique.
    """
    rows = raw.distinct()
    typed_rows = rows.select(
        "source_file",
        *[text_to_int(c).alias(c) for c in ("year", "month", "day_of_month", "day_of_week")],
        "op_unique_carrier",
        text_to_long("origin_airport_id").alias("origin_airport_id"),
        text_to_long("dest_airport_id").alias("dest_airport_id"),
        *[text_to_int(c).alias(c) for c in ("weather_delay", "arr_del15")],
    ).withColumn("fl_date", date_from_parts("year", "month", "day_of_month"))
    codes = airports.select("airport_id", "code")
    o = codes.select(F.col("airport_id").alias("_oid"), F.col("code").alias("origin"))
    d = codes.select(F.col("airport_id").alias("_did"), F.col("code").alias("dest"))
    joined = (typed_rows
              .join(o, typed_rows["origin_airport_id"] == o["_oid"], "left")
              .join(d, typed_rows["dest_airport_id"] == d["_did"], "left"))
    return joined.select("source_file", "year", "month", "day_of_month", "day_of_week", "fl_date",
                         "op_unique_carrier", "origin_airport_id", "dest_airport_id",
                         "origin", "dest", "weather_delay", "arr_del15")
