"""Training inputs: labels, class balance, the reproducible split and hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import label_for
from ..spec import FLIGHT_FEATURES, FLIGHT_KEY, OUTCOMES, SPLIT_SEED, FeatureSpec
from .cleaning import drop_unlabelled


def with_label(df: DataFrame, outcome: str, label: str = "label") -> DataFrame:
    """Rows that carry ``outcome``'s label, with the label added.

    Only this outcome's label decides; a null in another response never
    drops a row.
    """
    return drop_unlabelled(df.withColumn(label, label_for(outcome)), [label])


def class_counts(df: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Labelled, positive and negative rows per outcome, in one pass.

    All outcomes are counted by one global aggregation (partial per task,
    then a single tiny merge) and the result is unpivoted afterwards.
    """
    aggs = []
    for o in outcomes:
        y = label_for(o)
        aggs += [F.count(y).alias(f"{o}__rows"),
                 F.count_if(y == 1).alias(f"{o}__pos"),
                 F.count_if(y == 0).alias(f"{o}__neg")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{o}', `{o}__rows`, `{o}__pos`, `{o}__neg`" for o in outcomes)
    return wide.selectExpr(f"stack({len(outcomes)}, {stack}) AS (outcome, rows, positives, negatives)")


def label_balance(train: DataFrame, label: str = "label") -> tuple[float, int]:
    """``(1 - positives / rows, rows)`` over labelled training rows.

    Fails with a clear message when the rows hold a single class, because a
    weighted fit on one class has nothing to separate.
    """
    row = train.agg(F.count(F.col(label)).alias("rows"),
                    F.count_if(F.col(label) == 1).alias("pos")).first()
    rows, pos = row["rows"], row["pos"]
    if rows == 0 or pos == 0 or pos == rows:
        raise ValueError(
            f"training rows hold a single class for label {label!r} "
            f"({pos} positive of {rows}); a class-weighted model cannot be fitted")
    return 1.0 - pos / rows, rows


def balance_ratio(train: DataFrame, label: str = "label") -> float:
    """``1 - positives / rows`` over labelled training rows."""
    return label_balance(train, label)[0]


def weight_column(ratio: float, label: str = "label") -> Column:
    """Positives get the balance ratio, every other labelled row its complement,
    so both classes carry equal total weight."""
    return F.when(F.col(label) == 1, F.lit(ratio)).otherwise(F.lit(1.0 - ratio))


def class_weight_table(df: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> DataFrame:
    """Per outcome and label value present: rows with that label and their weight.

    Labels of all outcomes are unpivoted in one pass and counted with a
    partial aggregation, so the shuffle carries a handful of rows per task.
    """
    per_outcome = F.array(*[F.struct(F.lit(o).alias("outcome"), label_for(o).alias("label"))
                            for o in outcomes])
    labelled = (df.select(F.explode(per_outcome).alias("_o"))
                  .select("_o.outcome", "_o.label").where(F.col("label").isNotNull()))
    counts = labelled.groupBy("outcome", "label").agg(F.count(F.lit(1)).alias("rows"))
    per = Window.partitionBy("outcome")
    ratio = 1 - F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).over(per) / F.sum("rows").over(per)
    # `counts` has one row per outcome and label value, so the window is tiny.
    return counts.select("outcome", F.col("label").cast("int").alias("label"),
                         F.col("rows").cast("bigint").alias("rows"),
                         F.when(F.col("label") == 1, ratio).otherwise(1 - ratio).alias("weight"))


def key_bucket(key: Sequence[str], salt: str, buckets: int = 100) -> Column:
    """A stable bucket in [0, buckets) from the key columns and a salt.

    xxhash64 depends only on the values, never on partitioning, row order,
    cluster size or run.
    """
    return F.pmod(F.xxhash64(F.lit(salt), *[F.col(k) for k in key]), F.lit(buckets))


def in_train(key: Sequence[str] = FLIGHT_KEY, seed: int = SPLIT_SEED, train_share: float = 0.8) -> Column:
    """True for about ``train_share`` of keys; rows sharing a key share a side."""
    return key_bucket(key, f"split:{seed}", 10000) < int(round(train_share * 10000))


def fold_of(key: Sequence[str] = FLIGHT_KEY, seed: int = SPLIT_SEED, folds: int = 3) -> Column:
    """Cross-validation fold of a key, salted differently from the split."""
    return key_bucket(key, f"fold:{seed}", folds).cast("int")


def row_key_column(columns: Sequence[str]) -> Column:
    """A per-row hash for layouts without a flight key (used for a by-row split)."""
    return F.xxhash64(*[F.col(c) for c in columns])


def hasher(spec: FeatureSpec = FLIGHT_FEATURES, output: str = "features") -> FeatureHasher:
    """MLlib's feature hasher for a spec.

    A categorical column adds 1.0 to the slot of MurmurHash3(``name=value``)
    modulo the width; a numeric column adds its value to the slot of its
    name. Nulls add nothing; collisions add up. No vocabulary pass is needed.
    """
    return FeatureHasher(inputCols=list(spec.columns), categoricalCols=list(spec.categorical),
                         outputCol=output, numFeatures=spec.num_features)


def hash_features(df: DataFrame, spec: FeatureSpec = FLIGHT_FEATURES, output: str = "features") -> DataFrame:
    """Append the hashed sparse feature vector."""
    return hasher(spec, output).transform(df)


def vector_parts(vector: str) -> tuple[Column, Column]:
    """Slot indices (ascending) and values of an MLlib vector column, read on the
    JVM from the vector's stored form; dense vectors list every slot."""
    parsed = F.unwrap_udt(vector)
    size = parsed["size"]
    indices = F.when(parsed["type"] == 0, parsed["indices"]).otherwise(
        F.sequence(F.lit(0), size - 1))
    return indices, parsed["values"]
