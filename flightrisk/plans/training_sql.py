"""DuckDB SQL that states what the label and class-balance queries return."""

from .history_sql import INGEST_HISTORY_SQL, SQL_WEATHER_LABEL

LABELS = f"""
SELECT 'delay' AS outcome, arr_del15 AS label FROM ({INGEST_HISTORY_SQL})
UNION ALL SELECT 'weather', {SQL_WEATHER_LABEL} FROM ({INGEST_HISTORY_SQL})
UNION ALL SELECT 'cancellation', cancelled FROM ({INGEST_HISTORY_SQL})
"""

CLASS_COUNTS_SQL = f"""
SELECT outcome, count(label) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives
FROM ({LABELS}) GROUP BY outcome
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (
  SELECT outcome, label, count(*) AS rows FROM ({LABELS}) WHERE label IS NOT NULL GROUP BY ALL
), r AS (
  SELECT outcome, 1 - sum(CASE WHEN label = 1 THEN rows ELSE 0 END) / sum(rows) AS ratio
  FROM c GROUP BY outcome
)
SELECT c.outcome, CAST(c.label AS INTEGER) AS label, c.rows,
       CAST(CASE WHEN c.label = 1 THEN r.ratio ELSE 1 - r.ratio END AS DOUBLE) AS weight
FROM c JOIN r USING (outcome)
"""

LABELLED_HISTORY_SQL = f"""
SELECT *, {SQL_WEATHER_LABEL} AS label FROM ({INGEST_HISTORY_SQL})
WHERE {SQL_WEATHER_LABEL} IS NOT NULL
"""
