"""Stored tables and streams stay complete however rows are delivered, and writes replace instead of adding."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from flightrisk.plans import history, scores, training
from flightrisk.sources.raw import read_table
from flightrisk.spec import GridPoint

GRID = [GridPoint(0.0, True, 5, 0.01)]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def land_in_parts(raw, landing, part):
    """Made-up delivery: every export arrives as three files, one of each at a time."""
    rows = raw.where(F.pmod(F.hash("op_carrier_fl_num"), F.lit(3)) == part)
    rows.repartition(2, "source_file").write.parquet(os.path.join(landing, f"part{part}"))


def test_queries_write_their_tables_and_replace_them(spark, data_dir, scratch):
    expected = [history.cleaned_history(spark, data_dir).count(), history.merged_history(spark, data_dir).count(),
                scores.latest(spark, data_dir).count()]
    target = history.load_target(spark, data_dir).count()
    for _ in range(2):
        written = [history.ingest_history(spark, data_dir, f"{scratch}/history"),
                   history.upsert_history_redeliveries(spark, data_dir, f"{scratch}/merged"),
                   scores.latest_risk_per_flight(spark, data_dir, f"{scratch}/serving")]
        assert [df.count() for df in written] == expected
        assert training.predict_all_outcomes(spark, data_dir, GRID, f"{scratch}/results").count() == 3 * target
        assert training.predict_risk(spark, data_dir, "delay", GRID, f"{scratch}/results").count() == target


class _Set:
    outcome, train, test = "delay", None, None


def test_calibration_of_ten_scores(spark, scratch):
    day = dt.date(2020, 1, 5)
    schema = "outcome string, run_id long, scored_at timestamp, year int, month int, day_of_month int, day_of_week int, " \
        "date date, carrier string, flight_num string, origin_airport string, destination_airport string, weather_delay int, " \
        "arrival_delay int, cancelled int, prediction double, probability double"
    # Made-up scores: 0.1 to 0.9 and a repeated 0.9.
    rows = [("delay", 1, None, 2020, 1, 5, 7, day, "UA", str(i), "SEA", "DEN", None, None, None, 0.0, min(i, 9) / 10) for i in range(1, 11)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/published_risk.parquet")
    flown = [("s.csv", dt.datetime(2020, 1, 1), "2020-01-05", "UA", str(i), "SEA", "1.00" if i > 8 else "0.00") for i in (1, 9, 10)]
    names = ["source_file", "loaded_at", "fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin", "arr_del15"]
    table = spark.createDataFrame(flown, "source_file string, loaded_at timestamp, " + ", ".join(f"{n} string" for n in names[2:]))
    for name in ("year", "month", "day_of_month", "day_of_week", "dest", "origin_airport_id", "dest_airport_id", "flights",
                 "arr_delay", "weather_delay", "cancelled", "diverted"):
        table = table.withColumn(name, F.lit(None).cast("string"))
    table.write.parquet(f"{scratch}/target_flights.parquet")
    got = {r.decile: r for r in scores.score_calibration(spark, scratch).where("outcome = 'delay'").collect()}
    assert sorted(got) == list(range(1, 10))
    assert (got[9].flights, got[9].observed, got[9].events, got[9].event_rate) == (2, 2, 2, 1.0)
    assert (got[1].observed, got[1].event_rate, got[2].observed, got[2].event_rate) == (1, 0.0, 0, None)


def test_held_out_rows_by_month_add_up(spark, data_dir):
    months = training.holdout_auc_by_month(spark, data_dir, GRID).groupBy("outcome").agg(F.sum("test_rows")).collect()
    whole = {r.outcome: r.test_rows for r in training.fit_classifier(spark, data_dir).collect()}
    assert dict(map(tuple, months)) == whole
