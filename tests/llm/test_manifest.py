"""Merkle manifests against a tree built in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from flightrisk.llm.manifest import FANOUT, build_manifest, fold, proof_digest, record_hash


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """The root and, for each leaf, the hashes beside it from its level up."""
    beside, nodes = [[] for _ in hashes], [(h, [i]) for i, h in enumerate(hashes)]
    while len(nodes) > 1:
        runs = [nodes[k : k + FANOUT] for k in range(0, len(nodes), FANOUT)]
        for run in runs:
            for slot, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    beside[leaf] += [h for k, (h, _) in enumerate(run) if k != slot]
        nodes = [(digest(h for h, _ in run), [leaf for _, own in run for leaf in own]) for run in runs]
    return nodes[0][0], beside


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(3)
    # Made-up records: groups of many sizes, a null and an empty group name, a null key and repeated keys.
    sizes = {None: 17, "": 1, "é": 16, "z": 1, "hot": 4400, **{f"s{k}": rng.randrange(1, 40) for k in range(30)}}
    rows = [(group, key * 7, f"{group}{key}", "x") for group, n in sizes.items() for key in range(n)]
    rows += [("twice", 5, "same", "x")] * 2 + [("twice", None, "other", "x")]
    rng.shuffle(rows)
    records = spark.createDataFrame(rows, "source string, doc_id long, text string, tree string").repartition(4)
    hashed = records.withColumn("leaf", record_hash(F.col("doc_id"), F.col("text"))).drop("text")
    built = build_manifest(hashed, "source", "doc_id")
    got = built.select("source", "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("beside"),
                       fold(F.col("leaf"), F.col("proof")).alias("folded"), fold(F.lit("0"), F.col("proof")).alias("forged"))
    leaf_of = lambda key, text: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text))
    groups = {}
    for source, key, text, _ in rows:
        groups.setdefault(source, []).append((key is not None, key, leaf_of(key, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, upper = tree([trees[name][0] for name in names])
    expected = [(name, key, leaf, trees[name][0], root, digest([*beside, *above]))
                for name, above in zip(names, upper) for (_, key, leaf), beside in zip(sorted(groups[name]), trees[name][1])]
    found = got.collect()
    order = lambda row: tuple(map(str, row))
    assert sorted((tuple(r)[:6] for r in found), key=order) == sorted(expected, key=order)
    assert all(r.folded == root != r.forged for r in found)


def test_small_manifests(spark):
    schema = "doc_id long, source string, leaf string"
    assert build_manifest(spark.createDataFrame([], schema), "source", "doc_id").count() == 0
    only = build_manifest(spark.createDataFrame([(1, None, "aa")], schema), "source", "doc_id").first()
    assert (only.subroot, only.root, only.proof) == ("aa", "aa", [])


def test_values_cannot_shift_into_each_other(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc"), ("1:a", "b"), ("a", "1:b")]
    hashed = spark.createDataFrame(rows, "a string, b string").select(record_hash(F.col("a"), F.col("b")))
    assert hashed.distinct().count() == len(rows)
