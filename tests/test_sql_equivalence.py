"""Every query that SQL can state is compared with DuckDB over the same tables:
column names, row count and the rounded multiset of rows."""

import os

import pytest

from flightrisk.operators.alerts import risk_alerts
from flightrisk.plans import history, history_sql, records, records_sql, scores, scores_sql, training, training_sql

from .conftest import as_bag, duck

CASES = {
    "ingest_history": (history.ingest_history, history_sql.INGEST_HISTORY_SQL),
    "history_rejects": (history.history_rejects, history_sql.HISTORY_REJECTS_SQL),
    "cast_columns": (history.cast_columns, history_sql.CAST_COLUMNS_SQL),
    "date_from_parts": (history.date_from_parts, history_sql.DATE_FROM_PARTS_SQL),
    "parse_date": (history.parse_date, history_sql.PARSE_DATE_SQL),
    "load_target": (history.load_target, history_sql.LOAD_TARGET_SQL),
    "load_compact_layout": (history.load_compact_layout, history_sql.LOAD_COMPACT_LAYOUT_SQL),
    "upsert_history_redeliveries": (history.upsert_history_redeliveries,
                                    history_sql.UPSERT_HISTORY_REDELIVERIES_SQL),
    "history_as_of": (history.history_as_of, history_sql.HISTORY_AS_OF_SQL),
    "history_quality_report": (history.history_quality_report, history_sql.HISTORY_QUALITY_REPORT_SQL),
    "label_rates_by_carrier_month": (history.label_rates_by_carrier_month,
                                     history_sql.LABEL_RATES_BY_CARRIER_MONTH_SQL),
    "route_label_rates": (history.route_label_rates, history_sql.ROUTE_LABEL_RATES_SQL),
    "target_itineraries_without_history": (history.target_itineraries_without_history,
                                           history_sql.TARGET_ITINERARIES_WITHOUT_HISTORY_SQL),
    "airport_code_conflicts": (history.airport_code_conflicts, history_sql.AIRPORT_CODE_CONFLICTS_SQL),
    "flight_record_versions": (records.flight_record_versions, records_sql.FLIGHT_RECORD_VERSIONS_SQL),
    "requested_flight_records": (records.requested_flight_records, records_sql.REQUESTED_FLIGHT_RECORDS_SQL),
    "smoothed_route_rates": (records.smoothed_route_rates, records_sql.SMOOTHED_ROUTE_RATES_SQL),
    "schedule_drift": (records.schedule_drift, records_sql.SCHEDULE_DRIFT_SQL),
    "risk_alerts": (lambda spark, d: risk_alerts(scores.published(spark, d)), scores_sql.RISK_ALERTS_SQL),
    "latest_risk_per_flight": (scores.latest_risk_per_flight, scores_sql.LATEST_RISK_PER_FLIGHT_SQL),
    "publish_results": (scores.publish_results, scores_sql.PUBLISH_RESULTS_SQL),
    "select_outcome": (scores.select_outcome, scores_sql.SELECT_OUTCOME_SQL),
    "filter_itinerary": (scores.filter_itinerary, scores_sql.FILTER_ITINERARY_SQL),
    "filter_dates": (scores.filter_dates, scores_sql.FILTER_DATES_SQL),
    "risk_grid": (scores.risk_grid, scores_sql.RISK_GRID_SQL),
    "limit_rows": (scores.limit_rows, scores_sql.LIMIT_ROWS_SQL),
    "plan_trip": (scores.plan_trip, scores_sql.PLAN_TRIP_SQL),
    "plan_trip_by_outcome": (scores.plan_trip_by_outcome, scores_sql.PLAN_TRIP_BY_OUTCOME_SQL),
    "plan_trips_batch": (scores.plan_trips_batch, scores_sql.PLAN_TRIPS_BATCH_SQL),
    "resolve_outcome_choice": (scores.resolve_outcome_choice, scores_sql.RESOLVE_OUTCOME_CHOICE_SQL),
    "unanswered_requests": (scores.unanswered_requests, scores_sql.UNANSWERED_REQUESTS_SQL),
    "safest_flights_per_request": (scores.safest_flights_per_request, scores_sql.SAFEST_FLIGHTS_PER_REQUEST_SQL),
    "expected_event_rates": (scores.expected_event_rates, records_sql.EXPECTED_EVENT_RATES_SQL),
    "top_requested_itineraries": (scores.top_requested_itineraries, scores_sql.TOP_REQUESTED_ITINERARIES_SQL),
    "run_summary": (scores.run_summary, scores_sql.RUN_SUMMARY_SQL),
    "run_to_run_changes": (scores.run_to_run_changes, scores_sql.RUN_TO_RUN_CHANGES_SQL),
    "weekday_risk_profile": (scores.weekday_risk_profile, scores_sql.WEEKDAY_RISK_PROFILE_SQL),
    "riskiest_days_per_itinerary": (scores.riskiest_days_per_itinerary,
                                    scores_sql.RISKIEST_DAYS_PER_ITINERARY_SQL),
    "evaluate_published_risk": (scores.evaluate_published_risk, scores_sql.EVALUATE_PUBLISHED_RISK_SQL),
    "class_counts": (training.class_counts, training_sql.CLASS_COUNTS_SQL),
    "class_weights": (training.class_weights, training_sql.CLASS_WEIGHTS_SQL),
    "labelled_history": (training.labelled_history, training_sql.LABELLED_HISTORY_SQL),
}

# The smallest scale and the small copy with nulls, repeated rows and keys.
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    df = query(spark, data_dir)
    got = df.collect()
    cur = duck(data_dir).execute(sql)
    expected = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    assert len(got) == len(expected)
    assert as_bag(got) == as_bag(expected)
