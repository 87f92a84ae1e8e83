"""Merging scoring runs into the serving table as they arrive.

Score rows are appended to a delivered table partitioned by outcome,
flight month and batch. After each micro-batch, the (outcome, month)
partitions it touched are recomputed from every delivered row of those
partitions, keeping the newest run per flight, and replace the same
partitions of the serving table. Arrival order does not matter: the run
id, not the arrival, decides which score wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import merging
from .common import BATCH_COLUMN, file_stream, overwrite_partitions, run

MONTH = "date_month"


def merge_batch(batch: DataFrame, batch_id: int, delivered: str, serving: str) -> None:
    rows = (batch.select(*merging.PUBLISHED_COLUMNS).distinct()
            .withColumn(MONTH, F.date_format("date", "yyyy-MM"))
            .withColumn(BATCH_COLUMN, F.lit(batch_id)))
    overwrite_partitions(rows, delivered, ["outcome", MONTH, BATCH_COLUMN])
    spark = batch.sparkSession
    touched_keys = (spark.read.parquet(delivered).where(F.col(BATCH_COLUMN) == batch_id)
                    .select(F.col("outcome").cast("string").alias("outcome"),
                            F.col(MONTH).cast("string").alias(MONTH)).distinct().collect())
    if not touched_keys:
        return
    cond = None
    for r in touched_keys:
        month = F.col(MONTH).cast("string")
        term = (F.col("outcome").cast("string") == r["outcome"]) & (
            month.isNull() if r[MONTH] is None else month == r[MONTH])
        cond = term if cond is None else cond | term
    touched = (spark.read.parquet(delivered).where(cond)
               .withColumn("outcome", F.col("outcome").cast("string")))
    latest = merging.latest_scores(touched).withColumn(MONTH, F.date_format("date", "yyyy-MM"))
    overwrite_partitions(latest, serving, ["outcome", MONTH])


def start(spark: SparkSession, landing: str, schema: StructType, delivered: str, serving: str,
          checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start merging score files landing under ``landing`` into ``serving``."""
    stream = file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    return run(stream, lambda df, bid: merge_batch(df, bid, delivered, serving), checkpoint, available_now)


def read_serving(spark: SparkSession, serving: str) -> DataFrame:
    return (spark.read.parquet(serving).withColumn("outcome", F.col("outcome").cast("string"))
            .select(*merging.PUBLISHED_COLUMNS))
