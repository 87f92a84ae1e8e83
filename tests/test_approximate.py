"""Approximate queries against exact answers computed in DuckDB."""

import bisect
import math
import os

import pytest

from flightrisk.plans import history, scores
from flightrisk.plans.history_sql import INGEST_HISTORY_SQL
from flightrisk.plans.scores_sql import LATEST_RISK_PER_FLIGHT_SQL, OBSERVED_PAIRS

from .conftest import duck

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_legs_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(data_dir).execute(f"""
        SELECT op_unique_carrier, year, count(*),
               count(DISTINCT (op_carrier_fl_num, coalesce(origin, '<null>') || '|' || coalesce(dest, '<null>')))
        FROM ({INGEST_HISTORY_SQL}) GROUP BY ALL""").fetchall()}
    got = history.distinct_itineraries_approx(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, legs = exact[(r["op_unique_carrier"], r["year"])]
        assert r["rows"] == rows
        assert abs(r["legs_approx"] - legs) <= 0.05 * legs


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_one_percent_of_ranks(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    groups = {}
    for outcome, origin, p in duck(data_dir).execute(
            f"SELECT outcome, origin_airport, probability FROM ({LATEST_RISK_PER_FLIGHT_SQL}) "
            "WHERE probability IS NOT NULL").fetchall():
        groups.setdefault((outcome, origin), []).append(p)
    got = scores.probability_quantiles_approx(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["outcome"], r["origin_airport"])])
        n = len(values)
        assert r["flights"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = values.index(r[name]) + 1
            hi = n - values[::-1].index(r[name])
            # Some rank the value holds lies within 0.01 n of the exact rank.
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


def exact_auc(pairs):
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    if not pos or not neg:
        return None
    total = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
                for p in pos)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", FOLDERS)
def test_binned_auc_close_to_exact(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sql = OBSERVED_PAIRS.replace(
        "SELECT DISTINCT * FROM published_risk WHERE probability IS NOT NULL",
        f"SELECT * FROM ({LATEST_RISK_PER_FLIGHT_SQL}) WHERE probability IS NOT NULL")
    by_outcome = {}
    for outcome, _, p, _, y in duck(data_dir).execute(sql).fetchall():
        by_outcome.setdefault(outcome, []).append((p, y))
    exact = {o: (len(v), exact_auc(v)) for o, v in by_outcome.items()}
    got = scores.roc_auc_binned(spark, data_dir).collect()
    assert {r["outcome"] for r in got} == {k for k, v in exact.items() if v[1] is not None}
    for r in got:
        rows, auc = exact[r["outcome"]]
        assert r["rows"] == rows
        assert abs(r["auc_approx"] - auc) <= 0.01
