"""Streaming jobs over small landing folders built by the tests: the final
tables equal the batch results whatever the batch boundaries, across a stop
and restart."""

import datetime as dt
import os
import random
from collections import Counter
from flightrisk.streaming import frequent, merge_runs
from flightrisk.spec import RAW_HISTORY_COLUMNS

SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'loaded_at' else 'string'}" for c in RAW_HISTORY_COLUMNS)


def raw_row(source_file, loaded_at, fl_date, flight_num, origin, arr_del15, **other):
    values = {"source_file": source_file, "loaded_at": loaded_at, "year": fl_date[:4], "month": fl_date[5:7],
              "day_of_month": fl_date[8:10], "day_of_week": "1", "fl_date": fl_date, "op_unique_carrier": "UA",
              "op_carrier_fl_num": flight_num, "origin": origin, "dest": "DEN", "origin_airport_id": None,
              "dest_airport_id": None, "flights": "1.00", "arr_delay": None, "weather_delay": None,
              "arr_del15": arr_del15, "cancelled": "0.00", "diverted": "0.00"}
    values.update(other)
    return tuple(values[c] for c in RAW_HISTORY_COLUMNS)


# Made-up deliveries: a repeated row, a rejected row, a late row and a
# correction of an earlier flight in a later file.
FILES = {
    "ontime_2019_01.csv": [
        raw_row("ontime_2019_01.csv", dt.datetime(2019, 2, 5), "2019-01-03", "738", "SEA", "1.00"),
        raw_row("ontime_2019_01.csv", dt.datetime(2019, 2, 5), "2019-01-03", "738", "SEA", "1.00"),
        raw_row("ontime_2019_01.csv", dt.datetime(2019, 2, 5), "2019-01-03", "12", "SEA", "0.00"),
        raw_row("ontime_2019_01.csv", dt.datetime(2019, 2, 5), "not-a-date", "12", "SEA", "0.00"),
    ],
    "ontime_2019_02.csv": [
        raw_row("ontime_2019_02.csv", dt.datetime(2019, 3, 5), "2019-02-10", "738", "SEA", "n/a"),
        raw_row("ontime_2019_02.csv", dt.datetime(2019, 3, 5), "2019-01-03", "738", "SEA", "0.00"),
    ],
    "ontime_2019_03.csv": [
        raw_row("ontime_2019_03.csv", dt.datetime(2019, 4, 5), "2019-01-28", "99999", "SEA", "1.00"),
        raw_row("ontime_2019_03.csv", dt.datetime(2019, 4, 5), "2019-01-03", "44", "JFK", "1.00"),
    ],
}


def land(spark, landing, name):
    spark.createDataFrame(FILES[name], SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(landing, name.replace(".csv", "")))


def all_rows(spark):
    return spark.createDataFrame([r for rows in FILES.values() for r in rows], SCHEMA)


def test_merge_runs_stream_newest_run_wins_in_any_order(spark, scratch):
    cols = ("outcome string, date date, carrier string, flight_num string, origin_airport string, "
            "destination_airport string, run_id bigint, scored_at timestamp_ntz, year int, month int, "
            "day_of_month int, day_of_week int, weather_delay int, arrival_delay int, cancelled int, "
            "prediction double, probability double")

    def score(run, day, p):
        return ("delay", dt.date(2020, 1, day), "UA", "738", "SEA", "DEN", run, dt.datetime(2020, 1, 1),
                2020, 1, day, 3, None, None, None, float(p > 0.5), p)

    # Made-up scoring runs; the newest run lands first and rescoring is partial.
    runs = {2: [score(2, 1, 0.7)], 1: [score(1, 1, 0.2), score(1, 2, 0.4), score(1, 2, 0.4)]}
    landing, delivered, serving, ckpt = (os.path.join(scratch, d) for d in ("in", "delivered", "serving", "ckpt"))
    for run in (2, 1):
        spark.createDataFrame(runs[run], cols).write.mode("overwrite").parquet(os.path.join(landing, f"run{run}"))
        merge_runs.start(spark, landing, spark.createDataFrame([], cols).schema, delivered, serving,
                         ckpt).awaitTermination()
    got = {r["date"].day: (r["run_id"], r["probability"]) for r in merge_runs.read_serving(spark, serving).collect()}
    assert got == {1: (2, 0.7), 2: (1, 0.4)}


def test_frequent_requests_stay_within_their_bounds(spark, scratch):
    # Made-up requests: a few popular flights among many that are asked for once or twice.
    rng = random.Random(5)
    flights = [int(1.5 ** rng.uniform(0, 24)) for _ in range(30_000)]
    columns = ["carrier_input", "flightnum_input", "origin_input", "destination_input"]
    typed = lambda n: (rng.choice(["ua", "UA "]), f"{n:05d}", "sea", " DEN")
    landing, sketches, ckpt = (os.path.join(scratch, d) for d in ("in", "sketches", "ckpt"))
    schema = ", ".join(f"{c} string" for c in columns)
    tracked = 512
    for part in range(3):
        rows = [typed(n) for n in flights[part::3]] + [("UA", None, "SEA", "DEN")] * 5000
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, str(part)))
        if part:  # a restart, with two folders in the first run
            frequent.start(spark, landing, spark.createDataFrame([], schema).schema, sketches, ckpt, tracked,
                           max_files_per_trigger=3).awaitTermination()
    true = Counter(str(n) for n in flights)
    assert len(true) > 4 * tracked
    found = frequent.read_frequent(spark, sketches, 20, tracked).collect()
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert all((r.carrier, r.origin, r.dest) == ("UA", "SEA", "DEN") for r in found)
    assert all(r.requests_min <= true[r.flight_num] <= r.requests for r in found)
    surely = {n for n, count in true.items() if count > 2 * frequent.ERROR_FACTOR / tracked * len(flights)}
    assert surely and surely <= {r.flight_num for r in found}
    # A batch that is replayed replaces its own sketch.
    last = spark.read.parquet(os.path.join(landing, "2"))
    for _ in range(2):
        frequent.count_batch(last, 99, os.path.join(scratch, "again"), tracked)
    assert spark.read.parquet(os.path.join(scratch, "again")).first()["total"] == len(flights[2::3])


def test_few_requested_itineraries_are_counted_exactly(spark, data_root, scratch):
    from flightrisk.plans import scores

    data_dir = os.path.join(data_root, "sf0.01")
    asked = scores.requests(spark, data_dir)
    for batch_id, part in enumerate(asked.randomSplit([0.5, 0.5], 1)):
        frequent.count_batch(part, batch_id, scratch)
    frequent.count_batch(asked.limit(0), 2, scratch)
    got = frequent.read_frequent(spark, scratch).drop("requests_min")
    assert got.collect() == scores.top_requested_itineraries(spark, data_dir).collect()
