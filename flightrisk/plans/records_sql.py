"""DuckDB SQL that states what the queries over flight records return."""

from .history_sql import INGEST_HISTORY_SQL, LOAD_TARGET_SQL, SQL_VALID_ROW, UPSERT_HISTORY_REDELIVERIES_SQL, sql_date, sql_int
from .scores_sql import LATEST_RISK_PER_FLIGHT_SQL
from .training_sql import CLASS_COUNTS_SQL

_KEY = "fl_date, op_unique_carrier, op_carrier_fl_num, origin"
_REST = "source_file, year, month, day_of_month, day_of_week, dest, weather_delay, arr_del15, cancelled"
_REST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _REST.split(", "))

FLIGHT_RECORD_VERSIONS_SQL = f"""
WITH records AS (
  SELECT * FROM ({INGEST_HISTORY_SQL}) UNION ALL BY NAME SELECT * FROM ({LOAD_TARGET_SQL})
), versions AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY {_KEY} ORDER BY loaded_at) AS valid_to FROM (
    SELECT * FROM records WHERE origin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY}, loaded_at ORDER BY {_REST_ORDER}) = 1)
), scored AS (SELECT DISTINCT * FROM published_risk)
SELECT {', '.join('v.' + c for c in _KEY.split(', '))}, v.loaded_at AS valid_from, v.valid_to,
       {', '.join('v.' + c for c in _REST.split(', '))}, count(s.run_id) AS scores
FROM versions v LEFT JOIN scored s
  ON s.date = v.fl_date AND s.carrier = v.op_unique_carrier AND s.flight_num = v.op_carrier_fl_num
 AND s.origin_airport = v.origin AND s.scored_at >= v.loaded_at AND (v.valid_to IS NULL OR s.scored_at < v.valid_to)
GROUP BY ALL
"""

REQUESTED_FLIGHT_RECORDS_SQL = f"""
WITH records AS (
  SELECT loaded_at, source_file, {sql_date('fl_date')} AS fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest,
         {', '.join(f'{sql_int(c)} AS {c}' for c in
                    ('year', 'month', 'day_of_month', 'day_of_week', 'weather_delay', 'arr_del15', 'cancelled', 'arr_delay'))}
  FROM ontime_history WHERE {SQL_VALID_ROW}
), merged AS (
  SELECT * FROM records WHERE origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY}
    ORDER BY loaded_at DESC, {_REST_ORDER}, arr_delay DESC NULLS LAST) = 1
), past AS (
  SELECT op_unique_carrier, op_carrier_fl_num, origin, dest, count(*) AS flights, avg(arr_del15) AS delay_rate,
         avg(cancelled) AS cancel_rate,
         list_sort(list(arr_delay) FILTER (arr_delay IS NOT NULL)) AS minutes
  FROM merged GROUP BY ALL
)
SELECT request_id, coalesce(flights, 0) AS flights, delay_rate, cancel_rate,
       minutes[(len(minutes) + 1) // 2] AS median_minutes, minutes[(len(minutes) * 9 + 9) // 10] AS p90_minutes
FROM risk_requests LEFT JOIN past ON op_unique_carrier = carrier_input AND op_carrier_fl_num = flightnum_input
 AND origin = origin_input AND dest = destination_input
"""

_FEATURES = ("month", "day_of_month", "day_of_week", "op_unique_carrier", "op_carrier_fl_num", "origin", "dest")

SCHEDULE_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, count(*) FILTER (h > 0) AS history_values, count(*) FILTER (s > 0) AS schedule_values,
       sum(abs(h / all_h - s / all_s)) / 2 AS distance, coalesce(sum(s / all_s) FILTER (h = 0), 0) AS unseen_share
FROM (SELECT h, s, sum(h) OVER () AS all_h, sum(s) OVER () AS all_s FROM (
  SELECT v, count(*) FILTER (side = 0) AS h, count(*) FILTER (side = 1) AS s FROM (
    SELECT CAST({c} AS VARCHAR) AS v, 0 AS side FROM ({INGEST_HISTORY_SQL})
    UNION ALL SELECT CAST({c} AS VARCHAR), 1 FROM ({LOAD_TARGET_SQL})) GROUP BY v))""" for c in _FEATURES)

EXPECTED_EVENT_RATES_SQL = f"""
SELECT outcome, date, carrier, flight_num, origin_airport, destination_airport, probability, b AS base_rate,
       probability * b / (probability * b + (1 - probability) * (1 - b)) AS expected_rate
FROM ({LATEST_RISK_PER_FLIGHT_SQL})
LEFT JOIN (SELECT outcome, positives / rows AS b FROM ({CLASS_COUNTS_SQL})) USING (outcome)
"""

SMOOTHED_ROUTE_RATES_SQL = f"""
WITH labels AS (
  SELECT origin, dest, arr_del15 AS delay, cancelled AS cancellation,
         CASE WHEN weather_delay > 0 THEN 1 WHEN weather_delay = 0 OR arr_del15 = 0 THEN 0 END AS weather
  FROM ({UPSERT_HISTORY_REDELIVERIES_SQL})
), counts AS (
  {' UNION ALL '.join(f"SELECT '{o}' AS outcome, origin, dest, count({o}) AS known, "
                      f"count(*) FILTER ({o} = 1) AS events FROM labels GROUP BY ALL"
                      for o in ('delay', 'weather', 'cancellation'))}
), sums AS (
  SELECT outcome, count(*) - 1 AS others, sum(known) AS n, sum(events) / sum(known) AS p,
         sum(known * known) AS nn, sum(events * events / known) AS kk
  FROM counts WHERE known > 0 GROUP BY outcome
), strength AS (
  SELECT outcome, p, CASE WHEN p * (1 - p) * (n - nn / n - others) > 0 THEN
           least(1, greatest(0, (kk - n * p * p - p * (1 - p) * others) / (p * (1 - p) * (n - nn / n - others))))
         ELSE 0 END AS rho
  FROM sums
)
SELECT outcome, origin, dest, known, events, events / nullif(known, 0) AS event_rate,
       coalesce((events * rho + p * (1 - rho)) / nullif(known * rho + 1 - rho, 0), p) AS smoothed_rate
FROM counts LEFT JOIN strength USING (outcome)
"""
