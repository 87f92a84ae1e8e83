"""Merkle manifests: one hash that stands for a whole data set, and a short proof for each record.

Records are the leaves of one hash tree per group, and the groups' roots are the
leaves of a last tree. Whoever knows the root can check any record with its
proof alone: the hashes beside it on its way up.

Every level is a table of nodes. A window over it lends each node the hashes
before and after it at fixed offsets. The node's slot in its run of ``FANOUT``
siblings and the run's length tell which of these are its siblings, and the
first node of a run hashes them to the parent. On the way down, each parent
stands before its first child in that window, so its own proof reaches its
children without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightrisk.llm.components import settled
from flightrisk.llm.numbering import rank_within

FANOUT = 16
#: Nodes of one tree that a window holds; a multiple of ``FANOUT``, so no run is cut.
STRETCH = FANOUT * 256

#: What a node knows of the nodes above it: the siblings of each level, and the two roots.
ABOVE = "struct<proof:array<struct<before:string,after:string>>,subroot:string,root:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def record_hash(*values: Column) -> Column:
    """One hash of several values; null, empty text and shifted borders between values all differ."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _slot() -> Column:
    return F.col("place") % FANOUT


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the joined hashes of the siblings on either side of each node."""
    order = Window.partitionBy("tree", F.floor(F.col("place") / STRETCH)).orderBy("place", "is_node")
    run = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + _slot())
    earlier = [F.when(_slot() >= k, F.lag("hash", k).over(order)) for k in range(FANOUT - 1, 0, -1)]
    later = [F.when(_slot() + k < run, F.lead("hash", k).over(order)) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat_ws("", *earlier), "after": F.concat_ws("", *later)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and every level above them, up to the one that holds one node per tree."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).head()[0] or 0
    while largest > 1:
        first = _with_siblings(levels[-1].select("tree", "place", "size", "hash", F.lit(True).alias("is_node")))
        parents = first.where(_slot() == 0).select(
            "tree",
            F.floor(F.col("place") / FANOUT).alias("place"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            # A tree that has come down to one node is finished and waits for the others.
            F.when(F.col("size") == 1, F.col("hash")).otherwise(digest(F.col("hash"), F.col("after"))).alias("hash"),
        )
        levels.append(settled(parents))
        largest = -(-largest // FANOUT)
    return levels


def _descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The leaves with ``above``, given (``tree``, ``above``) of each tree's root."""
    parents = top.select("tree", F.lit(0).cast("long").alias("place"), "above")
    if len(levels) == 1:
        return levels[0].join(parents.drop("place"), "tree")
    order = Window.partitionBy("tree", F.floor(F.col("place") / STRETCH)).orderBy("place", "is_node")
    # The top level holds the roots themselves, which ``top`` describes.
    for nodes in reversed(levels[:-1]):
        lent = parents.select("tree", (F.col("place") * FANOUT).alias("place"), "above", F.lit(False).alias("is_node"))
        both = _with_siblings(nodes.withColumn("is_node", F.lit(True)).unionByName(lent, allowMissingColumns=True))
        both = both.withColumn("above", F.last("above", ignorenulls=True).over(order))
        step = F.array(F.struct("before", "after"))
        proof = F.when(F.col("size") == 1, F.col("above.proof")).otherwise(F.concat(step, F.col("above.proof")))
        parents = both.where("is_node").select(
            *nodes.columns, F.struct(proof.alias("proof"), F.col("above.subroot"), F.col("above.root")).alias("above")
        )
    return parents


def build_manifest(records: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds each record's hash (see ``record_hash``). The leaves of a
    ``group`` ascend by ``key``, nulls first, and every ``FANOUT`` neighbours
    become the hash of their joined hashes until one is left: the group's
    ``subroot``, which for a group of one record is its leaf. The subroots, in
    bytewise order of the groups with null first, lead to the ``root`` in the same way.
    ``proof`` lists, level by level, the joined hashes ``before`` and ``after`` the
    node that the record is in; ``fold`` computes the root from it.

    Records that repeat a key are leaves of their own, in the order of their
    hashes. An empty table gives no rows. Keep ``records`` narrow: they are
    sorted, so leave texts behind once they are hashed.
    """
    # Never null, and null sorts before every other group.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    named = records.select(tree.alias("tree"), F.col(leaf).alias("hash"), F.col(key).alias("key"), record.alias("record"))
    order = [F.col("key").asc_nulls_first(), F.col("hash")]
    leaves = settled(rank_within(named, "tree", order, "place", "size").drop("key"))
    levels = _levels(leaves)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash")
    upper = _levels(settled(rank_within(subroots, "tree", [F.col("group")], "place", "size")))
    root = upper[-1].select("tree", F.struct(F.array().alias("proof"), F.lit(None).alias("subroot"),
                                             F.col("hash").alias("root")).cast(ABOVE).alias("above"))
    groups = _descend(upper, root).select(
        F.col("group").alias("tree"),
        F.struct(F.col("above.proof"), F.col("hash").alias("subroot"), F.col("above.root")).alias("above"),
    )
    return _descend(levels, settled(groups)).select("record.*", "above.subroot", "above.root", "above.proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a record's hash and its proof lead to; any other hash leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def proof_digest(proof: Column) -> Column:
    """One hash of all siblings in a proof, from the record's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
