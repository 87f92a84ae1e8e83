"""The most requested itineraries, kept in bounded memory while requests stream in.

Counting every itinerary ever typed would need state that grows with them.
Each micro-batch is instead reduced to one frequent-items sketch of fixed size,
stored under its batch id, and readers combine the sketches. A replayed
batch replaces its own sketch, so no request counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.lookup import REQUESTED_ITINERARY, requested_itineraries
from .common import BATCH_COLUMN, file_stream, overwrite_partitions, run

#: Itineraries that a sketch can hold. Up to so many different ones are counted exactly.
TRACKED = 10_000
#: A sketch is wrong by at most this share of all requests, divided by the itineraries that it can hold.
ERROR_FACTOR = 2.625
ITINERARY_SCHEMA = ", ".join(f"{c} string" for c in REQUESTED_ITINERARY)


def count_batch(batch: DataFrame, batch_id: int, sketches: str, tracked: int = TRACKED) -> None:
    asked = requested_itineraries(batch).select(F.to_json(F.struct(*REQUESTED_ITINERARY)).alias("itinerary"))
    sketch = asked.agg(F.expr(f"approx_top_k_accumulate(itinerary, {int(tracked)})").alias("sketch"),
                       F.count("itinerary").alias("total"))
    overwrite_partitions(sketch.withColumn(BATCH_COLUMN, F.lit(batch_id)), sketches, [BATCH_COLUMN])


def start(spark: SparkSession, landing: str, schema: StructType, sketches: str, checkpoint: str,
          tracked: int = TRACKED, fmt: str = "parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start counting request files landing under ``landing``."""
    stream = file_stream(spark, landing, schema, fmt, max_files_per_trigger)
    return run(stream, lambda df, bid: count_batch(df, bid, sketches, tracked), checkpoint, available_now)


def read_frequent(spark: SparkSession, sketches: str, n: int = 20, tracked: int = TRACKED) -> DataFrame:
    """The ``n`` most requested itineraries so far: ``rank``, the itinerary, ``requests`` and ``requests_min``.

    The true number of requests lies between ``requests_min`` and ``requests``. An
    itinerary can be missing only if it has less than twice the greatest error, which is
    ``ERROR_FACTOR`` / ``tracked`` of all requests. ``tracked`` is what the stream was started with.
    """
    combined = spark.read.parquet(sketches).agg(
        F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"), F.sum("total").alias("_total"))
    items = combined.select("_total", F.expr(f"inline(approx_top_k_estimate(sketch, {int(tracked)}))"))
    error = F.floor(F.col("_total") * (ERROR_FACTOR / tracked))
    counted = items.select(F.from_json("item", ITINERARY_SCHEMA).alias("_i"), F.col("count").alias("requests"),
                           F.greatest(F.lit(1), F.col("count") - error).alias("requests_min"))
    order = [F.col("requests").desc(), *[F.col(c).asc() for c in REQUESTED_ITINERARY]]
    top = counted.select("_i.*", "requests", "requests_min").orderBy(*order).limit(n)
    # At most n rows are ranked.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *REQUESTED_ITINERARY,
                      "requests", "requests_min")
