"""Model queries against held-out quality floors and brute-force tuning."""

import os

import pytest
from flightrisk.plans import training
from flightrisk.sources.raw import read_table

FLOORS = {"delay": 0.56, "cancellation": 0.60, "weather": 0.70}
COMPACT_FLOORS = {"delay": 0.55, "weather": 0.68}


def test_baseline_meets_floors(spark, data_root):
    rows = training.fit_classifier(spark, os.path.join(data_root, "sf0.01")).collect()
    assert {r["outcome"] for r in rows} == set(FLOORS)
    for r in rows:
        assert r["test_rows"] >= 10000
        assert r["test_auc"] >= FLOORS[r["outcome"]], r


def test_compact_baseline_meets_floors(spark, data_root):
    rows = training.fit_classifier_compact(spark, os.path.join(data_root, "sf0.1")).collect()
    assert {r["outcome"] for r in rows} == set(COMPACT_FLOORS)
    for r in rows:
        assert r["test_rows"] >= 10000
        assert r["test_auc"] >= COMPACT_FLOORS[r["outcome"]], r


def test_backtest_meets_floors_and_covers_every_year(spark, data_root):
    rows = training.backtest_by_year(spark, os.path.join(data_root, "sf0.01")).collect()
    seen = {(r["outcome"], r["test_year"]): r for r in rows}
    assert len(seen) == len(rows) == 3 * len({r["test_year"] for r in rows})
    floors = {"delay": 0.55, "cancellation": 0.57, "weather": 0.70}
    for (outcome, year), r in seen.items():
        later = seen.get((outcome, year + 1))
        assert later is None or later["train_rows"] == r["train_rows"] + r["test_rows"]
        assert r["test_rows"] < 10000 or r["auc"] >= floors[outcome], r
