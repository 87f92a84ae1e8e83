"""Bottom-k fingerprints of documents.

A fingerprint is the ``k`` smallest hashes of a text's distinct shingles
(runs of five words). Two fingerprints tell how alike their texts are, how
much of one lies in the other and how many shingles each has; fingerprints of
parts merge into the fingerprint of the whole. Up to ``k`` shingles every
figure is exact, beyond that the relative error is about ``1 / sqrt(k)``.

Everything is a Spark expression on array columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
K = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, words: int = WORDS, k: int = K) -> Column:
    """The ``k`` smallest shingle hashes of a text, ascending, as array<bigint>.

    Words are separated by white space and compared in lower case. A text with
    fewer than ``words`` words has one shingle of them all. A null, empty or
    blank text has an empty fingerprint.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    found = F.array_remove(F.split(lowered, r"[\x20\x09-\x0D]+"), "")

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own) - words + 1, F.lit(1)))
        return F.when(F.size(own) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda start: F.xxhash64(F.slice(own, start, words)))
        )

    return _smallest(_let(found, hashes), k)


def merge(left: Column, right: Column, k: int = K) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    return _smallest(F.concat(left, right), k)


def merge_groups(df: DataFrame, group: str, column: str, k: int = K) -> DataFrame:
    """One fingerprint per value of ``group``, merged from all of its rows.

    Only the ``k`` smallest hashes of each task's part of a group are shuffled.
    Groups whose rows all have empty fingerprints have no row in the result.
    """
    hashes = df.select(group, F.explode(column).alias("_hash")).distinct()
    ranked = Window.partitionBy(group).orderBy("_hash")
    kept = hashes.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= k)
    return kept.groupBy(group).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""
    share_below = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share_below)


def _overlap(left: Column, right: Column, k: int, use: Callable[[Column, Column], Column]) -> Column:
    """``use(union's fingerprint, share of it that both sides have)``."""

    def shared(union: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(left, right), union))
        return use(union, both / F.size(union))

    return _let(merge(left, right, k), shared)


def resemblance(left: Column, right: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity, 0 to 1. Two empty fingerprints are alike (1)."""
    return _overlap(
        left, right, k, lambda union, share: F.when(F.size(union) == 0, 1.0).otherwise(share)
    )


def containment(left: Column, right: Column, k: int = K) -> Column:
    """Estimated share of the left text's shingles that the right text has too, 0 to 1.

    An empty fingerprint is contained in any other (1).
    """
    return _overlap(
        left,
        right,
        k,
        lambda union, share: F.when(F.size(left) == 0, 1.0).otherwise(
            F.least(share * distinct_shingles(union, k) / distinct_shingles(left, k), F.lit(1.0))
        ),
    )


def as_text(sketch: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per hash; equal if and only if they are equal."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
