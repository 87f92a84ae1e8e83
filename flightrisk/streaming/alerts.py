"""Alerts as scoring runs arrive: one for each flight whose risk rises above the threshold.

A small table keeps what is known of each flight: its score in the newest run and in
the one before. A micro-batch is judged against that table and writes it anew, so
earlier runs are never read again. Two copies take turns: a replayed batch finds
the one that the batch before it wrote.

A run may be cut by the border of two micro-batches, so that a later row changes a
flight's score in a run that has been judged already. The new verdict is
appended then, and readers go by the newest one. A replayed batch
replaces its own verdicts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.alerts import ALERT_COLUMNS, THRESHOLD, judge_runs
from ..operators.merging import newest_per_key
from ..spec import SCORED_FLIGHT_KEY
from .common import BATCH_COLUMN, file_stream, overwrite_partitions, run

VERDICT_SCHEMA = ("outcome string, date date, carrier string, flight_num string, origin_airport string, "
                  "destination_airport string, run_id long, probability double, previous_probability double, "
                  "is_alert boolean")
KNOWN_SCHEMA = f"{VERDICT_SCHEMA}, scored_at long, {BATCH_COLUMN} long"
TURN = "turn"


def read_known(spark: SparkSession, known: str, batch_id: int) -> DataFrame:
    """What was known of each flight after micro-batch ``batch_id``, one row per flight."""
    rows = spark.read.schema(f"{KNOWN_SCHEMA}, {TURN} int").parquet(known)
    return rows.where((F.col(TURN) == batch_id % 2) & (F.col(BATCH_COLUMN) == batch_id)).drop(TURN, BATCH_COLUMN)


def alert_batch(batch: DataFrame, batch_id: int, alerts: str, known: str, threshold: float) -> None:
    """Append the alerts of one micro-batch and write what is known of each flight after it."""
    before = read_known(batch.sparkSession, known, batch_id - 1) if batch_id else None
    judged = judge_runs(batch, before, threshold).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        verdicts = judged.where("is_new").select(*ALERT_COLUMNS, "is_alert", BATCH_COLUMN)
        overwrite_partitions(verdicts, alerts, [BATCH_COLUMN])
        newest = judged.where("is_newest").drop("is_newest", "is_new").withColumn(TURN, F.lit(batch_id % 2))
        overwrite_partitions(newest, known, [TURN])
    finally:
        judged.unpersist()


def start(spark: SparkSession, landing: str, schema: StructType, alerts: str, checkpoint: str,
          threshold: float = THRESHOLD, fmt: str = "parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start raising alerts from score files landing under ``landing`` in the order of their
    runs; what is known of each flight is kept in ``<alerts>_known``."""
    stream = file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    micros = F.unix_micros(F.col("scored_at").cast("timestamp")).alias("scored_at")
    scores = stream.where(F.col("probability").isNotNull()).select(*SCORED_FLIGHT_KEY, "run_id", micros, "probability")
    return run(scores, lambda df, bid: alert_batch(df, bid, alerts, f"{alerts}_known", threshold), checkpoint,
               available_now)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Every alert once, as the newest verdict on its flight and run has it."""
    verdicts = spark.read.schema(f"{VERDICT_SCHEMA}, {BATCH_COLUMN} long").parquet(alerts)
    newest = newest_per_key(verdicts, [*SCORED_FLIGHT_KEY, "run_id"], BATCH_COLUMN)
    return newest.where("is_alert").select(*ALERT_COLUMNS)
