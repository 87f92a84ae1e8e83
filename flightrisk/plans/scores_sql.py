"""DuckDB SQL that states what the score and lookup queries return.

Each constant is a complete query over the tables registered as views
under their own names; the tests compare the Spark plans with them.
"""

from .history_sql import LOAD_TARGET_SQL, sql_date

PUBLISHED_COLUMNS = ("outcome, date, carrier, flight_num, origin_airport, destination_airport, run_id, "
                     "scored_at, year, month, day_of_month, day_of_week, weather_delay, arrival_delay, "
                     "cancelled, prediction, probability")

LOOKUP_COLUMNS = ("outcome, run_id, date, day_of_week, carrier, flight_num, origin_airport, "
                  "destination_airport, prediction, probability")

# Rows of one flight tied on the run id are ordered by the other columns,
# descending with nulls last, so the choice is fixed.
SCORE_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("scored_at", "probability", "prediction", "year", "month",
                                     "day_of_month", "day_of_week", "weather_delay", "arrival_delay",
                                     "cancelled"))

LATEST_RISK_PER_FLIGHT_SQL = f"""
SELECT {PUBLISHED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY outcome, date, carrier, flight_num, origin_airport,
                                            destination_airport ORDER BY run_id DESC, {SCORE_TIEBREAK}) AS rn
  FROM (SELECT DISTINCT * FROM published_risk)
) WHERE rn = 1
"""

PUBLISH_RESULTS_SQL = LATEST_RISK_PER_FLIGHT_SQL

SELECT_OUTCOME_SQL = "SELECT * FROM published_risk WHERE outcome = 'weather'"

BUSIEST_ITINERARY = """
SELECT carrier, flight_num, origin_airport, destination_airport FROM published_risk
GROUP BY ALL ORDER BY count(*) DESC, carrier NULLS FIRST, flight_num NULLS FIRST,
         origin_airport NULLS FIRST, destination_airport NULLS FIRST LIMIT 1
"""

FILTER_ITINERARY_SQL = f"""
SELECT {LOOKUP_COLUMNS} FROM published_risk
WHERE (carrier, flight_num, origin_airport, destination_airport) IN ({BUSIEST_ITINERARY})
"""

FILTER_DATES_SQL = f"""
SELECT {LOOKUP_COLUMNS} FROM published_risk
WHERE date > DATE '2020-02-15' AND date <= DATE '2020-02-29'
"""

RISK_GRID_SQL = """
SELECT outcome, carrier, flight_num, origin_airport, destination_airport, date, day_of_week,
       avg(probability) AS probability, count(*) AS rows
FROM published_risk GROUP BY ALL
"""

LIMIT_ROWS_SQL = f"""
SELECT {LOOKUP_COLUMNS} FROM published_risk WHERE outcome = 'delay'
ORDER BY date NULLS FIRST, carrier NULLS FIRST, flight_num NULLS FIRST, origin_airport NULLS FIRST,
         destination_airport NULLS FIRST, run_id NULLS FIRST, probability NULLS FIRST,
         day_of_week NULLS FIRST, prediction NULLS FIRST
LIMIT 5000
"""

PLAN_TRIP_SQL = f"""
SELECT date, day_of_week, avg(probability) AS probability, count(*) AS rows
FROM published_risk
WHERE outcome = 'delay'
  AND (carrier, flight_num, origin_airport, destination_airport) IN ({BUSIEST_ITINERARY})
  AND date > DATE '2020-02-15'
GROUP BY ALL ORDER BY date, day_of_week LIMIT 5000
"""

PLAN_TRIP_BY_OUTCOME_SQL = f"""
SELECT date, day_of_week, avg(probability) AS probability, count(*) AS rows
FROM published_risk
WHERE outcome = 'cancellation'
  AND (carrier, flight_num, origin_airport, destination_airport) IN ({BUSIEST_ITINERARY})
  AND date > DATE '2020-03-01' AND date <= DATE '2020-06-30'
GROUP BY ALL ORDER BY date, day_of_week LIMIT 5000
"""

RESOLVED_REQUESTS = f"""
SELECT request_id,
       CASE WHEN outcome_choice IS NULL THEN 'delay'
            WHEN outcome_choice IN ('delay', 'weather', 'cancellation') THEN outcome_choice END AS outcome,
       carrier_input, flightnum_input, origin_input, destination_input,
       {sql_date('start_date')} AS s, {sql_date('end_date')} AS e
FROM risk_requests
"""

RESOLVE_OUTCOME_CHOICE_SQL = f"SELECT request_id, outcome FROM ({RESOLVED_REQUESTS})"

PLAN_TRIPS_BATCH_SQL = f"""
SELECT r.request_id, p.date, p.day_of_week, avg(p.probability) AS probability, count(*) AS rows
FROM ({RESOLVED_REQUESTS}) r
JOIN published_risk p
  ON p.outcome = r.outcome AND p.carrier = r.carrier_input AND p.flight_num = r.flightnum_input
 AND p.origin_airport = r.origin_input AND p.destination_airport = r.destination_input
 AND (r.s IS NULL OR p.date > r.s) AND (r.e IS NULL OR p.date <= r.e)
GROUP BY ALL
"""

UNANSWERED_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN outcome IS NULL THEN 'unknown_outcome'
            WHEN s IS NOT NULL AND e IS NOT NULL AND e <= s THEN 'empty_range'
            WHEN carrier_input IS NULL OR flightnum_input IS NULL OR origin_input IS NULL
                 OR destination_input IS NULL THEN 'missing_input'
            ELSE 'no_match' END AS reason
FROM ({RESOLVED_REQUESTS})
WHERE request_id NOT IN (SELECT request_id FROM ({PLAN_TRIPS_BATCH_SQL}))
"""

SAFEST_FLIGHTS_PER_REQUEST_SQL = f"""
SELECT * FROM (
  SELECT r.request_id, CAST(row_number() OVER (
           PARTITION BY r.request_id
           ORDER BY p.probability, p.date, p.carrier NULLS LAST, p.flight_num NULLS LAST) AS INTEGER) AS rank,
         p.date, p.carrier, p.flight_num, p.probability
  FROM ({RESOLVED_REQUESTS}) r
  JOIN ({LATEST_RISK_PER_FLIGHT_SQL}) p
    ON p.outcome = r.outcome AND p.origin_airport = r.origin_input AND p.destination_airport = r.destination_input
   AND p.date IS NOT NULL AND p.probability IS NOT NULL
   AND (r.s IS NULL OR p.date > r.s) AND (r.e IS NULL OR p.date <= r.e))
WHERE rank <= 3
"""

TOP_REQUESTED_ITINERARIES_SQL = """
WITH n AS (
  SELECT upper(trim(carrier_input)) AS carrier,
         CASE WHEN trim(flightnum_input) <> '' AND ltrim(trim(flightnum_input), '0') = '' THEN '0'
              ELSE ltrim(trim(flightnum_input), '0') END AS flight_num,
         upper(trim(origin_input)) AS origin, upper(trim(destination_input)) AS dest
  FROM risk_requests
), c AS (
  SELECT carrier, flight_num, origin, dest, count(*) AS requests FROM n
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, carrier, flight_num, origin, dest) AS INTEGER) AS rank,
       carrier, flight_num, origin, dest, requests
FROM c ORDER BY requests DESC, carrier, flight_num, origin, dest LIMIT 20
"""

RUN_SUMMARY_SQL = """
SELECT outcome, run_id, count(*) AS rows, max(scored_at) AS scored_at,
       avg(probability) AS mean_probability, avg(prediction) AS positive_share
FROM (SELECT DISTINCT * FROM published_risk) GROUP BY ALL
"""

RUN_TO_RUN_CHANGES_SQL = f"""
WITH per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY outcome, date, carrier, flight_num, origin_airport,
                                              destination_airport, run_id ORDER BY {SCORE_TIEBREAK}) AS k
    FROM (SELECT DISTINCT * FROM published_risk)
  ) WHERE k = 1
), r AS (
  SELECT *, row_number() OVER w AS rn, lead(run_id) OVER w AS run_id_old,
         lead(probability) OVER w AS probability_old
  FROM per_run WINDOW w AS (PARTITION BY outcome, date, carrier, flight_num, origin_airport,
                                         destination_airport ORDER BY run_id DESC)
)
SELECT outcome, date, carrier, flight_num, origin_airport, destination_airport,
       run_id AS run_id_new, run_id_old, probability AS probability_new, probability_old,
       probability - probability_old AS change
FROM r WHERE rn = 1 AND run_id_old IS NOT NULL
"""

WEEKDAY_RISK_PROFILE_SQL = f"""
SELECT outcome, origin_airport, day_of_week, count(*) AS flights, avg(probability) AS probability
FROM ({LATEST_RISK_PER_FLIGHT_SQL}) GROUP BY ALL
"""

RISKIEST_DAYS_PER_ITINERARY_SQL = f"""
SELECT carrier, flight_num, origin_airport, destination_airport, CAST(rank AS INTEGER) AS rank, date, probability
FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier, flight_num, origin_airport, destination_airport
                               ORDER BY probability DESC, date) AS rank
  FROM ({LATEST_RISK_PER_FLIGHT_SQL}) WHERE outcome = 'delay' AND probability IS NOT NULL
) WHERE rank <= 3
"""

OBSERVED_PAIRS = f"""
WITH t AS ({LOAD_TARGET_SQL}),
labels AS (
  SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, 'delay' AS outcome, arr_del15 AS label FROM t
  UNION ALL
  SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, 'cancellation', cancelled FROM t
  UNION ALL
  SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, 'weather',
         CASE WHEN weather_delay > 0 THEN 1 WHEN weather_delay = 0 THEN 0
              WHEN weather_delay IS NULL AND arr_del15 = 0 THEN 0 END FROM t
)
SELECT s.outcome, s.run_id, s.probability, s.prediction, l.label
FROM (SELECT DISTINCT * FROM published_risk WHERE probability IS NOT NULL) s
JOIN labels l ON s.outcome = l.outcome AND s.date = l.fl_date AND s.carrier = l.op_unique_carrier
 AND s.flight_num = l.op_carrier_fl_num AND s.origin_airport = l.origin
WHERE l.label IS NOT NULL
"""

EVALUATE_PUBLISHED_RISK_SQL = f"""
WITH pairs AS ({OBSERVED_PAIRS}),
cells AS (
  SELECT outcome, run_id, probability,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY outcome, run_id ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM cells
),
auc AS (
  SELECT outcome, run_id,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM ranked GROUP BY ALL
),
stats AS (
  SELECT outcome, run_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
         avg(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS accuracy,
         avg(CASE WHEN label = 1 THEN CASE WHEN prediction = label THEN 1 ELSE 0 END END) AS tpr,
         avg(CASE WHEN label = 0 THEN CASE WHEN prediction = label THEN 1 ELSE 0 END END) AS tnr
  FROM pairs GROUP BY ALL
)
SELECT s.outcome, s.run_id, s.rows, s.positives, CAST(a.auc AS DOUBLE) AS auc, s.accuracy,
       CASE WHEN tpr IS NOT NULL AND tnr IS NOT NULL THEN (tpr + tnr) / 2 END AS balanced_accuracy
FROM stats s LEFT JOIN auc a ON s.outcome = a.outcome AND s.run_id = a.run_id
"""

RISK_ALERTS_SQL = """
WITH per_run AS (
  SELECT * FROM published_risk WHERE probability IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY outcome, date, carrier, flight_num, origin_airport, destination_airport, run_id
    ORDER BY scored_at DESC, probability DESC) = 1
)
SELECT * FROM (
  SELECT outcome, date, carrier, flight_num, origin_airport, destination_airport, run_id, probability,
         lag(probability) OVER (
           PARTITION BY outcome, date, carrier, flight_num, origin_airport, destination_airport
           ORDER BY run_id) AS previous_probability
  FROM per_run)
WHERE probability > 0.5 AND coalesce(previous_probability <= 0.5, true)
"""
