"""Answering lookup requests as they arrive, against the stored scores.

The result store is fixed while the stream runs, so it is reduced to risk
cells once and checkpointed into the shared checkpoint folder; every
micro-batch of requests is then joined with those cells and written under
its batch id, replacing any earlier attempt of the same batch. A request
belongs to exactly one batch (the checkpoint records which), so no request
is answered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import lookup
from .common import BATCH_COLUMN, file_stream, overwrite_partitions, run

ANSWER_COLUMNS = ("request_id", "date", "day_of_week", "probability", "rows")


def answer_batch(batch: DataFrame, batch_id: int, cells: DataFrame, answers: str) -> None:
    out = lookup.answer_requests(batch, cells).withColumn(BATCH_COLUMN, F.lit(batch_id))
    overwrite_partitions(out, answers, [BATCH_COLUMN])


def start(spark: SparkSession, landing: str, schema: StructType, results: DataFrame, answers: str,
          checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start answering request files landing under ``landing`` from ``results``."""
    cells = lookup.risk_cells(results).checkpoint()
    stream = file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    return run(stream, lambda df, bid: answer_batch(df, bid, cells, answers), checkpoint, available_now)


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    return spark.read.parquet(answers).select(*ANSWER_COLUMNS)
