"""Physical-plan properties that matter at scale."""

import os

import pytest

from flightrisk.operators import cleaning, merging, versions
from flightrisk.plans import history, scores, training
from flightrisk.sources.raw import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_wins_limits_rows_before_the_shuffle(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_of(merging.latest_scores(read_table(spark, data_dir, "published_risk")))
    exchange = plan.index("Exchange hashpartitioning(outcome")
    assert "WindowGroupLimit" in plan[exchange:]  # partial limit below the exchange
    assert plan.count("Exchange") == 1
    # Flight records are dealt out before they are ordered, so no task orders a whole file part.
    plan = plan_of(history.merged_history(spark, data_dir))
    exchange = plan.index("Exchange hashpartitioning(fl_date")
    assert "WindowGroupLimit" in plan[:exchange] and "Sort" not in plan[exchange:]
    assert plan.count("Exchange") == 1


def test_record_versions_are_dealt_out_once(spark, data_root):
    rows = cleaning.valid_records(history.raw_history(spark, os.path.join(data_root, "sf0.001")))
    plan = plan_of(versions.record_versions(rows))
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]


def test_vectors_and_unanswered_requests_take_the_short_way(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert "json" not in plan_of(training.hash_features(spark, data_dir))
    assert "LeftAnti" in plan_of(scores.unanswered_requests(spark, data_dir))


def test_history_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(history.target_itineraries_without_history(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line and "op_carrier_fl_num" in line
            and "source_file" not in line]
    assert scan, "the flown legs are read without the other history columns"


@pytest.mark.parametrize("query", [
    history.cleaned_history, history.label_rates_by_carrier_month, scores.plan_trips_batch,
    scores.evaluate_published_risk, training.hash_features, training.class_counts,
])
def test_no_python_in_plans(spark, data_root, query):
    plan = plan_of(query(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
