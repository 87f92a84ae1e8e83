"""DuckDB SQL that states what the history queries return.

Each constant is a complete query over the tables registered as views
under their own names. The tests run them in DuckDB and compare with the
Spark plans. Shared fragments are composed with small helpers so the
parsing rules are written once.
"""


def sql_int(c: str) -> str:
    """Decimal text truncated toward zero to INTEGER, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
            f"THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS INTEGER) END")


def sql_bigint(c: str) -> str:
    """Whole-number text as BIGINT, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END")


def sql_date(c: str) -> str:
    """First ten characters as a yyyy-MM-dd date, else NULL."""
    head = f"substr(CAST({c} AS VARCHAR), 1, 10)"
    return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({head} AS DATE) END")


def sql_date_from_parts(y: str, m: str, d: str) -> str:
    return (f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
            f"THEN TRY_CAST(lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0')"
            f" || '-' || lpad(CAST({d} AS VARCHAR), 2, '0') AS DATE) END")


SQL_VALID_FLIGHT_NUMBER = "coalesce(regexp_full_match(op_carrier_fl_num, '[0-9]{1,4}'), false)"
SQL_VALID_ROW = f"({sql_date('fl_date')} IS NOT NULL AND {SQL_VALID_FLIGHT_NUMBER})"

SQL_TYPED_COLUMNS = ", ".join([
    "source_file", "loaded_at",
    *[f"{sql_int(c)} AS {c}" for c in ("year", "month", "day_of_month", "day_of_week")],
    f"{sql_date('fl_date')} AS fl_date",
    "op_unique_carrier", "op_carrier_fl_num", "origin", "dest",
    *[f"{sql_int(c)} AS {c}" for c in ("weather_delay", "arr_del15", "cancelled")],
])


def sql_cleaned(table: str) -> str:
    return f"SELECT {SQL_TYPED_COLUMNS} FROM (SELECT DISTINCT * FROM {table} WHERE {SQL_VALID_ROW})"


SQL_MERGED_COLUMNS = ("fl_date, op_unique_carrier, op_carrier_fl_num, origin, source_file, loaded_at, "
                      "year, month, day_of_month, day_of_week, dest, weather_delay, arr_del15, cancelled")


# Rows of one flight tied on load time are ordered by every other column,
# descending with nulls last, so the choice is fixed.
SQL_HISTORY_TIEBREAK = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("loaded_at", "source_file", "year", "month", "day_of_month",
                                     "day_of_week", "dest", "weather_delay", "arr_del15", "cancelled"))


def sql_merged(cleaned_sql: str) -> str:
    return (f"SELECT {SQL_MERGED_COLUMNS} FROM (SELECT *, row_number() OVER (PARTITION BY fl_date, "
            f"op_unique_carrier, op_carrier_fl_num, origin ORDER BY {SQL_HISTORY_TIEBREAK}) AS rn "
            f"FROM ({cleaned_sql}) WHERE origin IS NOT NULL) WHERE rn = 1")


SQL_WEATHER_LABEL = ("CASE WHEN weather_delay > 0 THEN 1 WHEN weather_delay = 0 THEN 0 "
                     "WHEN weather_delay IS NULL AND arr_del15 = 0 THEN 0 END")

INGEST_HISTORY_SQL = sql_cleaned("ontime_history")

LOAD_TARGET_SQL = sql_cleaned("target_flights")

HISTORY_REJECTS_SQL = f"""
SELECT source_file, loaded_at, fl_date, op_carrier_fl_num,
       concat_ws(',', CASE WHEN {sql_date('fl_date')} IS NULL THEN 'bad_date' END,
                      CASE WHEN NOT {SQL_VALID_FLIGHT_NUMBER} THEN 'bad_flight_number' END) AS reason
FROM ontime_history
WHERE NOT {SQL_VALID_ROW}
"""

CAST_COLUMNS_SQL = "SELECT source_file, " + ", ".join(
    f"{sql_int(c)} AS {c}" for c in
    ("year", "month", "day_of_month", "day_of_week", "weather_delay", "arr_del15", "cancelled")
) + " FROM ontime_history"

DATE_FROM_PARTS_SQL = f"""
SELECT year, month, day_of_month,
       {sql_date_from_parts(sql_int('year'), sql_int('month'), sql_int('day_of_month'))} AS date
FROM ontime_compact
"""

PARSE_DATE_SQL = f"""
SELECT request_id, {sql_date('start_date')} AS "start", {sql_date('end_date')} AS "end"
FROM risk_requests
"""

LOAD_COMPACT_LAYOUT_SQL = f"""
WITH t AS (
  SELECT source_file,
         {sql_int('year')} AS year, {sql_int('month')} AS month,
         {sql_int('day_of_month')} AS day_of_month, {sql_int('day_of_week')} AS day_of_week,
         op_unique_carrier,
         {sql_bigint('origin_airport_id')} AS origin_airport_id,
         {sql_bigint('dest_airport_id')} AS dest_airport_id,
         {sql_int('weather_delay')} AS weather_delay, {sql_int('arr_del15')} AS arr_del15
  FROM (SELECT DISTINCT * FROM ontime_compact)
)
SELECT t.source_file, t.year, t.month, t.day_of_month, t.day_of_week,
       {sql_date_from_parts('t.year', 't.month', 't.day_of_month')} AS fl_date,
       t.op_unique_carrier, t.origin_airport_id, t.dest_airport_id,
       o.code AS origin, d.code AS dest, t.weather_delay, t.arr_del15
FROM t
LEFT JOIN airports o ON t.origin_airport_id = o.airport_id
LEFT JOIN airports d ON t.dest_airport_id = d.airport_id
"""

UPSERT_HISTORY_REDELIVERIES_SQL = sql_merged(INGEST_HISTORY_SQL)

HISTORY_AS_OF_SQL = sql_merged(
    f"SELECT * FROM ({INGEST_HISTORY_SQL}) WHERE loaded_at <= TIMESTAMP '2018-01-01 00:00:00'")

HISTORY_QUALITY_REPORT_SQL = f"""
WITH per_row AS (
  SELECT *, count(*) AS n FROM ontime_history GROUP BY ALL
), flagged AS (
  SELECT source_file, loaded_at, n,
         NOT {SQL_VALID_ROW} AS rejected,
         {sql_date('fl_date')} < {sql_date_from_parts(
             "TRY_CAST(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})\\.csv$', 1) AS INTEGER)",
             "TRY_CAST(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})\\.csv$', 2) AS INTEGER)",
             "1")} AS late,
         {sql_int('arr_del15')} IS NULL AS no_label
  FROM per_row
)
SELECT source_file, max(loaded_at) AS loaded_at,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN rejected THEN n ELSE 0 END) AS BIGINT) AS rejected_rows,
       CAST(sum(CASE WHEN late THEN n ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(sum(CASE WHEN no_label THEN n ELSE 0 END) AS BIGINT) AS null_arr_del15
FROM flagged GROUP BY source_file
"""

LABEL_RATES_BY_CARRIER_MONTH_SQL = f"""
SELECT upper(trim(op_unique_carrier)) AS carrier, month,
       count(*) AS flights,
       avg(arr_del15) AS delay_rate, avg(cancelled) AS cancel_rate,
       avg({SQL_WEATHER_LABEL}) AS weather_rate
FROM ({UPSERT_HISTORY_REDELIVERIES_SQL})
GROUP BY 1, 2
"""

ROUTE_LABEL_RATES_SQL = f"""
SELECT origin, dest, count(*) AS flights, avg(arr_del15) AS delay_rate, avg(cancelled) AS cancel_rate
FROM ({UPSERT_HISTORY_REDELIVERIES_SQL})
GROUP BY 1, 2
"""

TARGET_ITINERARIES_WITHOUT_HISTORY_SQL = f"""
WITH t AS (
  SELECT op_unique_carrier, op_carrier_fl_num, origin, dest, count(*) AS target_rows
  FROM ({LOAD_TARGET_SQL}) WHERE origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY ALL
), h AS (
  SELECT DISTINCT op_unique_carrier, op_carrier_fl_num, origin, dest
  FROM ({INGEST_HISTORY_SQL}) WHERE origin IS NOT NULL AND dest IS NOT NULL
)
SELECT t.* FROM t
WHERE NOT EXISTS (
  SELECT 1 FROM h WHERE h.op_unique_carrier IS NOT DISTINCT FROM t.op_unique_carrier
    AND h.op_carrier_fl_num = t.op_carrier_fl_num AND h.origin = t.origin AND h.dest = t.dest)
"""

AIRPORT_CODE_CONFLICTS_SQL = """
SELECT code, list(airport_id ORDER BY airport_id) AS airport_ids,
       list(airport_name ORDER BY airport_id) AS names
FROM airports GROUP BY code HAVING count(*) >= 2
"""
