"""Connected components of graphs that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Makes Spark remove a finished query's shuffle files at once, not when the driver happens to collect garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to the folder in spark.checkpoint.dir.

    Later steps read the written rows, so losing an executor costs none of the
    work before this point, and the shuffle files that led here can go.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        # A new query, since a query takes this setting when it is made.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(_CLEAN_UP, before)


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the bigint pairs (``a``, ``b``).

    ``component`` is the smallest node that can be reached. Nodes without links
    to other nodes are not in the result; pairs with a null are ignored.

    Each round ties every node first to its smallest neighbour and then to
    that one's smallest neighbour. The number of rows never grows, and the
    number of rounds grows with the logarithm of the longest path.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = settled(pairs.where(links["a"] != links["b"]).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), "least")
        # Each larger neighbour is now tied to a smaller node; repeat that among the smaller ones.
        up = up.select("a", F.col("least").alias("b")).distinct()
        smallest = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(smallest, "a").select(
            F.explode(F.array_distinct(F.array("a", "b"))).alias("a"), F.col("least").alias("b")
        )
        pairs = settled(down.where(F.col("a") != F.col("b")).distinct())
