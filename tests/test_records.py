"""Record versions, drift, delay levels, routes, calibration and alerts against plain Python."""

import datetime as dt
import itertools
import math
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from flightrisk.operators import alerts, calibration, drift, merging, shifts, shrinkage, versions
from flightrisk.plans import history, scores
from flightrisk.streaming import alerts as alert_stream
from flightrisk.streaming import lookups

from .conftest import as_bag

DAY = dt.date(2020, 3, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_versions_at_a_time_are_the_history_as_of_then(spark, data_dir):
    cleaned = history.cleaned_history(spark, data_dir)
    moment = dt.datetime(2018, 1, 1)
    known = versions.valid_at(versions.record_versions(cleaned), moment).withColumnRenamed("valid_from", "loaded_at")
    expected = merging.history_as_of(cleaned, moment)
    assert as_bag(known.select(*expected.columns).collect()) == as_bag(expected.collect())


def test_drift_of_small_tables(spark):
    table = lambda values: spark.createDataFrame([(v,) for v in values], "c string")
    figures = lambda a, b: tuple(drift.feature_drift(table(a), table(b), ["c"]).first())
    assert figures(["x", "x", None, " x"], ["x", None, "y", "y"]) == ("c", 3, 3, 0.5, 0.5)
    assert figures(["x", "y", "y"] * 7, ["y", "x", "y"] * 3) == ("c", 2, 2, 0.0, 0.0)
    assert figures([], ["x"]) == ("c", 0, 1, None, None) and figures([], []) == ("c", 0, 0, None, None)


def test_stretches_equal_every_way_to_cut():
    rng = np.random.default_rng(1)
    gain = lambda d, u: d.sum() * math.log(d.sum() / u.sum()) if d.sum() else 0.0
    for _ in range(40):
        delayed, usual = rng.poisson(rng.choice([5, 40], 7)), rng.uniform(5, 30, 7)
        value = {}
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 7), k) for k in range(7)):
            edges = [0, *cuts, 7]
            value[cuts] = sum(gain(delayed[a:b], usual[a:b]) for a, b in zip(edges, edges[1:])) - 8 * len(cuts)
        found = tuple(shifts.stretches(delayed, usual))
        assert value[found] == pytest.approx(max(value.values()))


def test_a_lasting_shift_is_found_and_the_season_is_not(spark):
    # Made-up flights: all routes are late in January; from 2018 on twice as many from JFK are.
    rows = []
    for year, month, origin in itertools.product(range(2015, 2020), range(1, 13), ("SEA", "ORD", "JFK")):
        late = 40 if month == 1 else 10
        late *= 2 if origin == "JFK" and year >= 2018 else 1
        rows += [(dt.date(year, month, 1 + i % 28), origin, "DEN", int(i < late)) for i in range(100)]
    levels = shifts.delay_levels(spark.createDataFrame(rows, "fl_date date, origin string, dest string, arr_del15 int"))
    got = {(r.origin, r.stretch): (r.since, r.flights, r.is_current) for r in levels.collect()}
    assert got == {("SEA", 0): (dt.date(2015, 1, 1), 6000, True), ("ORD", 0): (dt.date(2015, 1, 1), 6000, True),
                   ("JFK", 0): (dt.date(2015, 1, 1), 3600, False), ("JFK", 1): (dt.date(2018, 1, 1), 2400, True)}


def test_curves_equal_pooled_neighbours(spark):
    rng = random.Random(6)
    pairs = [(o, round(rng.random(), 2), rng.randrange(2)) for o in ("delay", "weather") for _ in range(150)]
    curves = calibration.fit_curves(spark.createDataFrame(pairs, "outcome string, probability double, label int"),
                                    ["delay", "weather", "cancellation"])
    asked = [(o, p) for o in ("delay", "weather", "cancellation") for p in [None, 0.0, 1.0, *(k / 200 for k in range(200))]]
    got = calibration.apply_curves(spark.createDataFrame(asked, "outcome string, probability double"), curves).collect()
    for outcome in ("delay", "weather"):
        cells = sorted({p: [y for o, q, y in pairs if (o, q) == (outcome, p)] for o, p, _ in pairs if o == outcome}.items())
        blocks = []
        for score, labels in cells:
            blocks.append([[score], labels])
            while len(blocks) > 1 and np.mean(blocks[-2][1]) >= np.mean(blocks[-1][1]):
                last = blocks.pop()
                blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1]]
        x = [s for b in blocks for s in b[0]]
        y = [np.mean(b[1]) for b in blocks for _ in b[0]]
        rates = {r.probability: r.event_rate for r in got if r.outcome == outcome}
        assert rates.pop(None) is None
        assert all(rate == pytest.approx(np.interp(p, x, y)) for p, rate in rates.items())
    assert {r.event_rate for r in got if r.outcome == "cancellation"} == {None}


def test_alerts_do_not_depend_on_batches_or_restarts(spark, scratch):
    rng = random.Random(2)
    # Made-up runs: scores around the threshold, repeated rows, unknown scores and a flight without a carrier.
    rows = []
    for run_id, flight in itertools.product(range(1, 7), range(25)):
        for _ in range(rng.choice([0, 1, 1, 3])):
            rows.append(("delay", DAY, rng.choice(["UA"]) if flight else None, str(flight), "SEA", "DEN", run_id,
                         dt.datetime(2020, 1, run_id, rng.randrange(3)), rng.choice([None, 0.2, 0.5, 0.6, 0.9])))
    schema = alert_schema = ("outcome string, date date, carrier string, flight_num string, origin_airport string, "
                             "destination_airport string, run_id long, scored_at timestamp_ntz, probability double")
    published = spark.createDataFrame(rows, schema)
    expected = as_bag(alerts.risk_alerts(published).collect())
    assert len(expected) > 20
    landing = f"{scratch}/in"
    # Parts of any size in the order of the runs; most parts end within a run.
    for k in range(0, len(rows), 40):
        part = rows[k : k + 40] + rows[k : k + 3]
        spark.createDataFrame(part, alert_schema).coalesce(1).write.parquet(f"{landing}/{k}")
        alert_stream.start(spark, landing, published.schema, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert as_bag(alert_stream.read_alerts(spark, f"{scratch}/out").collect()) == expected


def test_alert_stream_knows_one_row_per_flight_and_appends_changes_only(spark, scratch):
    # Made-up runs of two flights; the last file repeats run 2 and brings a later score of it.
    at = lambda run_id, hour=0: dt.datetime(2020, 1, run_id, hour)
    row = lambda flight, run_id, score, hour=0: ("delay", DAY, "UA", flight, "SEA", "DEN", run_id, at(run_id, hour), score)
    files = [[row("1", 1, 0.2), row("2", 1, 0.9)], [row("1", 2, 0.8)], [row("1", 2, 0.8), row("1", 2, 0.4, 5)]]
    schema = ("outcome string, date date, carrier string, flight_num string, origin_airport string, "
              "destination_airport string, run_id long, scored_at timestamp_ntz, probability double")
    for k, rows in enumerate(files):
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(f"{scratch}/in/{k}")
        alert_stream.start(spark, f"{scratch}/in", df.schema, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    known = alert_stream.read_known(spark, f"{scratch}/out_known", 2)
    assert sorted((r.flight_num, r.run_id, r.probability, r.previous_probability) for r in known.collect()) == [
        ("1", 2, 0.4, 0.2), ("2", 1, 0.9, None)]
    verdicts = spark.read.parquet(f"{scratch}/out").select("batch_id", "flight_num", "run_id", "is_alert").collect()
    assert sorted(map(tuple, verdicts)) == [(0, "2", 1, True), (1, "1", 2, True), (2, "1", 2, False)]


def test_answers_of_a_request_stream(spark, data_dir, scratch):
    asked, results = scores.requests(spark, data_dir), scores.published(spark, data_dir)
    for part in range(2):
        asked.where(F.col("request_id") % 2 == part).write.parquet(f"{scratch}/in/{part}")
        lookups.start(spark, f"{scratch}/in", asked.schema, results, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert as_bag(lookups.read_answers(spark, f"{scratch}/out").collect()) == as_bag(scores.plan_trips_batch(spark, data_dir).collect())


def test_smoothed_rates_of_small_tables(spark):
    schema = "outcome string, route string, known long, events long"
    # Made-up counts: routes that differ, routes that do not, a family of one route, and one without known rows.
    rows = [("apart", "a", 1000, 700), ("apart", "b", 1000, 300), ("apart", "c", 2, 2), ("apart", "d", 0, 0),
            ("alike", "a", 100, 50), ("alike", "b", 100, 50), ("alike", "c", 1, 1),
            ("alone", "a", 4, 1), ("none", "a", 0, 0), ("never", "a", 5, 0), ("never", "b", 7, 0)]
    got = {r[:2]: r[4:] for r in shrinkage.smoothed_rates(spark.createDataFrame(rows, schema), "outcome").collect()}
    # By hand, with a third of the variance between the routes.
    n, k, nn, kk = 2002, 1002, 2_000_004, 490 + 90 + 2
    p = k / n
    rho = (kk - k * p - 2 * p * (1 - p)) / (p * (1 - p) * (n - nn / n - 2))
    shrunk = lambda known, events: (events * rho + p * (1 - rho)) / (known * rho + 1 - rho)
    assert 0.3 < rho < 0.35
    for route, known, events in (("a", 1000, 700), ("b", 1000, 300), ("c", 2, 2)):
        assert got["apart", route] == pytest.approx((events / known, shrunk(known, events)))
    assert got["apart", "d"] == (None, pytest.approx(p))
    assert {got["alike", r][1] for r in "abc"} == {101 / 201}
    assert got["alone", "a"] == (0.25, 0.25) and got["none", "a"] == (None, None)
    assert got["never", "a"] == got["never", "b"] == (0.0, 0.0)
    assert shrinkage.smoothed_rates(spark.createDataFrame([], schema), "outcome").count() == 0
