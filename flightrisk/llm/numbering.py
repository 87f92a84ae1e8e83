"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.components import settled

BLOCKS = 256


def number_within(
    df: DataFrame, group: str, order: list[Column], column: str, blocks: int = BLOCKS
) -> DataFrame:
    """Add ``column``: 0, 1, 2 ... within each value of ``group``, without gaps.

    A group may hold any share of the rows, so it is never sorted in one task.
    The hash of the ``order`` values deals each group into ``blocks`` blocks;
    rows are numbered inside their block and moved up by the sizes of the
    blocks before it. The block sizes are at most ``blocks`` rows a group.

    Rows of one block follow ``order``. Rows that agree on all of ``order``
    get different numbers in no fixed order, so give it a unique key.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_of")).count()
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_group", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside).cast("long") - 1)
    joined = numbered.join(
        offsets, numbered[group].eqNullSafe(offsets["_group"]) & (numbered["_block"] == offsets["_of"])
    )
    return joined.select(
        *[numbered[c] for c in df.columns if c != column],
        (F.col("_row") + F.col("_offset")).alias(column),
    )


def rank_within(df: DataFrame, group: str, order: list[Column], column: str, size: str) -> DataFrame:
    """Add ``column``: each row's rank, from 0, within its ``group`` by ``order``; and ``size``, the group's rows.

    A group may hold any share of the rows: ranges of (``group``, ``order``) are
    dealt over the tasks, each task ranks its own range, and only the ranges'
    row counts are summed up across them. Rows that agree on all of ``order``
    get different ranks in no fixed order. Null is a group of its own.
    """
    # Written before they are ranged, because Spark samples the rows once to find
    # the ranges, and after, so that both reads below see the same ranges.
    ranges = settled(settled(df).repartitionByRange(F.col(group).asc_nulls_first(), *order)
                     .withColumn("_range", F.spark_partition_id()))
    counts = ranges.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).count()
    whole = Window.partitionBy("_group")
    before = F.sum("count").over(whole.orderBy("_of")) - F.col("count")
    counts = counts.select("_group", "_of", before.alias("_before"), F.sum("count").over(whole).alias("_size"))
    rank = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    ranked = ranges.withColumn("_rank", rank)
    joined = ranked.join(counts, ranked[group].eqNullSafe(counts["_group"]) & (ranked["_range"] == counts["_of"]))
    return joined.select(*[ranked[c] for c in df.columns if c not in (column, size)],
                         (F.col("_rank") + F.col("_before")).alias(column), F.col("_size").alias(size))
