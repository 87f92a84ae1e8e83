"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a percentage. Every such pair is found, without comparing all pairs:

1. Equal sets are one set from here on.
2. Sets of similar size fall into size bands. The sizes in a band bound how
   many shingles two linked sets can differ in, say ``d``. Each set is split by
   hash into more than ``d`` parts, so two linked sets agree in a whole part.
   Shingles that very many texts have do not count for this.
3. Sets that agree in a part are compared by hashed bitmap: the bits in which two
   bitmaps differ bound the overlap of the sets from above. Sets that can be alike
   go to the same tiles, whole texts and all; others never meet there.
4. A tile compares its sets by bitmap too. Only pairs that pass
   are intersected exactly. If only groups are asked for, pairs that are connected
   already are passed over; if links are counted, none is.

What leaves a tile is at most one row per document, however many pairs are
alike: a link that connects it to its group and, if asked for, its number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightrisk.llm.components import connected_components, settled
from flightrisk.llm.text_arrays import mix, shingle_sets, text_blocks

WORDS = 5
PERCENT = 80
#: Ratio of the largest to the smallest set size in a band.
BAND = 1.5
#: Shingles in a block of a tile, about; a tile holds two blocks at most.
BLOCK_SHINGLES = 1 << 20
#: Share of all texts from which on a shingle is common.
COMMON = 0.001
#: Sets that agree in a part are compared there, unless there are more than this; such a crowd meets in tiles.
CROWD = 128


def _bands(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """(smallest size, largest size, parts, most differing shingles) of each band up to ``largest``."""
    bands, low = [], 1
    mean = (100 + percent) / (2 * max(100 - percent, 1)) / 1.25
    thin = exp(-mean) * (1 + mean)
    while low <= largest:
        high = max(low, int(low * BAND))
        differ = 2 * high * (100 - percent) // (100 + percent)
        bands.append((low, high, differ + int(1.5 * thin * differ) + 4, differ))
        low = high + 1
    return bands


def part_keys(
    own: np.ndarray, percent: int, bands: list[tuple[int, int, int, int]], common: np.ndarray
) -> np.ndarray:
    """Hashes of the parts of a set by which it can meet sets that link with it.

    Shingles in ``common`` are left out of the parts: that cannot make two sets
    differ in more parts, and texts that only share a common passage do not
    meet. Parts with fewer than two shingles tell little and are left out too, as
    long as another part must agree. A set that is mostly made of common
    shingles has too few parts left, and also meets others by all its shingles.
    """
    at = np.searchsorted(common, own)
    at[at == len(common)] = 0
    rare = own[common[at] != own] if len(common) else own
    keys = [own[:0]]

    def add(used: np.ndarray, parts: int, differ: int, least_sizes: tuple[int, ...], salt: int) -> bool:
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(used), dtype=np.uint64)])
        edges = (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)
        cuts = np.searchsorted(used >> np.uint64(32), edges)
        cuts[-1] = len(used)
        sizes = np.diff(cuts)
        for least in least_sizes:
            enough = (sizes < least).sum() < parts - differ
            if enough:
                break
        kept = np.flatnonzero(sizes >= least)
        content = sums[cuts[kept + 1]] - sums[cuts[kept]]
        keys.append(mix(mix(content + np.uint64(parts + salt)) + kept.astype(np.uint64)))
        return bool(enough)

    for smallest, largest, parts, differ in bands:
        # The larger of two linked sets lies in this band, and this set may be either.
        if largest < len(own):
            continue
        if smallest > len(own) * 100 // percent:
            break
        if not add(rare, parts, differ, (2, 1), 0):
            add(own, parts, differ, (2, 1, 0), 1 << 40)
    return np.concatenate(keys)


def _count_common(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, d, o in text_blocks(batch.column(0)) for s in shingle_sets(d, o, words)]
            if sets:
                found, counts = np.unique(np.concatenate(sets), return_counts=True)
                # What is common in the whole is as common in one batch at least.
                often = counts >= max(2, COMMON * len(sets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(counts[often])], ["shingle", "documents"]
                )

    return count


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles that more than ``COMMON`` of all texts have, and 16 texts at least.

    There are at most ``1 / COMMON`` times as many as an average text has.
    """
    counts = texts.select("text").mapInArrow(_count_common(words), "shingle long, documents long")
    least = max(16, int(COMMON * texts.count()))
    common = counts.groupBy("shingle").agg(F.sum("documents").alias("documents")).where(F.col("documents") > least)
    found = common.select("shingle").toArrow().column("shingle").to_numpy()
    return np.sort(found.view(np.uint64))


def _set_hashes(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set."""
    salts = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    return tuple(
        np.array([mix(own ^ salt).sum(dtype=np.uint64) for own in sets], np.uint64).view(np.int64)
        for salt in salts
    )


def bitmap(own: np.ndarray) -> bytes:
    """A bit for each value of some bits of the hash, set if an odd number of shingles have it; least bits first.

    Two sets differ in as many shingles at least as their bitmaps differ in bits.
    """
    bits = max(64, 1 << len(own).bit_length())
    counts = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _may_link(one: tuple[int, int, int], two: tuple[int, int, int], percent: int) -> bool:
    """Whether two sets, as (shingles, bits, bitmap), can reach the similarity."""
    (size, bits, left), (other, other_bits, right) = sorted((one, two))
    if size * 100 < percent * other:
        return False
    while other_bits > bits:
        # Half as many bits of the hash: both halves fall onto each other.
        other_bits //= 2
        right = (right >> other_bits) ^ (right & ((1 << other_bits) - 1))
    total = size + other
    return (total - (left ^ right).bit_count()) * (100 + percent) >= 2 * percent * total


def _alike(percent: int):
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
        found: list[tuple[int, int]] = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            # Sets that can link, directly or by others here, are tied to one of them.
            tied: list[list[tuple]] = []
            for _, name, size, bits in group:
                own = size, 8 * len(bits), int.from_bytes(bits, "little")
                near = [t for t in tied if any(_may_link(own, other, percent) for _, other in t)]
                found += [(t[0][0], name) for t in near]
                tied = [t for t in tied if t not in near] + [[*chain(*near), (name, own)]]
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    return alike


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                columns = [pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, _set_hashes(sets))]
                ids = batch.column(0).slice(row, len(sets))
                columns.append(pa.array(map(bitmap, sets), pa.binary()))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_shingles", "hash", "check", "bitmap"])

    return describe


def _meet(words: int, percent: int, common, crowd: int):
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _bands(percent, 1 << 40)
        for batch in batches:
            keys, nodes = [], []
            for _, data, offsets in text_blocks(batch.column(0)):
                sets = shingle_sets(data, offsets, words)
                hashes, _ = _set_hashes(sets)
                for k in np.unique(hashes, return_index=True)[1]:
                    if not len(sets[k]):
                        continue
                    own = part_keys(sets[k], percent, bands, common.value)
                    keys.append(own)
                    nodes.append(np.full(len(own), hashes[k]))
            if not keys:
                continue
            key, node = np.concatenate(keys), np.concatenate(nodes)
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            once = np.ones(len(key), bool)
            once[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            key, node = key[once], node[once]
            # A crowd in a part is tied to its first set here, so that the part leaves each batch once.
            begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(begins, len(key)))
            crowded = np.repeat(sizes > crowd, sizes)
            first = np.repeat(begins, sizes)
            later = crowded & (first != np.arange(len(key)))
            tied = np.unique(np.stack([node[first[later]], node[later]]), axis=1)
            pair = mix(tied[0].view(np.uint64) * np.uint64(3) + tied[1].view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([key[~later], pair, pair]).view(np.int64)),
                    pa.array(np.concatenate([node[~later], tied[0], tied[1]])),
                    pa.array(np.concatenate([crowded[~later], np.ones(2 * len(pair), bool)])),
                ],
                ["part", "hash", "crowded"],
            )

    return meet


def linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, by their exact intersection."""
    if len(left) > len(right):
        left, right = right, left
    at = np.searchsorted(right, left)
    at[at == len(right)] = 0
    shared = int((right[at] == left).sum())
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _likely(
    sets: list[np.ndarray], block: np.ndarray, percent: int, group: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Each position with the later ones that its set may link with, by bitmap; ``sets`` ascend in size.

    If there are two blocks, only pairs across them are compared. Positions that
    are in the same ``group`` by then are left out.
    """
    sizes = np.array([len(s) for s in sets])
    bits = max(64, 1 << int(sizes.max()).bit_length())
    bits = min(bits, 1 << 14)
    maps = np.stack(
        [
            np.packbits(np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)
            for s in sets
        ]
    ).view(np.uint64)
    across = block.min() != block.max()
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sets)):
        others = slice(i + 1, ends[i])
        total = sizes[i] + sizes[others]
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        likely = (total - differ) * (100 + percent) >= 2 * percent * total
        if group is not None:
            likely &= group[others] != group[i]
        if across:
            likely &= block[others] != block[i]
        yield i, np.flatnonzero(likely) + i + 1


def connect(sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that link and together connect all sets that links connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, block = [sets[i] for i in order], block[order]
    group, found = np.arange(len(sets)), []
    for i, others in _likely(sets, block, percent, group):
        for j in others:
            if group[j] != group[i] and linked(sets[i], sets[j], percent):
                group[group == group[j]] = group[i]
                found.append((int(order[i]), int(order[j])))
    return found


def count_links(
    sets: list[np.ndarray], block: np.ndarray, copies: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each position one of its group, and the number of links, where set ``j`` counts ``copies[j]`` times."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    # Small numbers for the shingles, so that a set can be marked in a table.
    shingles, numbers = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    numbered = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(shingles), bool)
    copies, group, links = copies[order], np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i, others in _likely([sets[k] for k in order], block[order], percent):
        if not len(others):
            continue
        marked[numbered[i]] = True
        # In runs of bounded size, however many sets are alike.
        for part in np.split(others, np.flatnonzero(np.diff(np.cumsum(sizes[others]) // BLOCK_SHINGLES)) + 1):
            starts = np.cumsum(sizes[part]) - sizes[part]
            shared = np.add.reduceat(marked[np.concatenate([numbered[j] for j in part])], starts, dtype=np.int64)
            alike = part[100 * shared >= percent * (sizes[i] + sizes[part] - shared)]
            links[i] += copies[alike].sum()
            links[alike] += copies[i]
            joined = np.unique(group[alike])
            if (joined != group[i]).any():
                group[np.isin(group, joined)] = group[i]
        marked[numbered[i]] = False
    back = np.argsort(order)
    return order[group[back]], links[back]


def _compare(words: int, percent: int, counted: bool):
    def compare(tile: pa.Table) -> pa.Table:
        sets = []
        for chunk in tile.column("text").chunks:
            for _, data, offsets in text_blocks(chunk):
                sets += shingle_sets(data, offsets, words)
        ids, block = tile.column("doc_id").to_numpy(), tile.column("block").to_numpy()
        if not counted:
            pairs = np.array(connect(sets, block, percent), np.int64).reshape(-1, 2)
            return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]], "links": np.zeros(len(pairs), np.int64)})
        # Rows that repeat a doc_id are compared once.
        ids, rows = np.unique(ids, return_index=True)
        copies = tile.column("copies").to_numpy()[rows]
        group, links = count_links([sets[k] for k in rows], block[rows], copies, percent)
        some = links > 0
        return pa.table({"a": ids[some], "b": ids[group[some]], "links": links[some]})

    return compare


def _tiles(candidates: DataFrame, percent: int) -> DataFrame:
    """(doc_id, block, i, j, meeting): each document's tiles.

    A small meeting is one block. The documents of a large one fall into classes
    by size, and the hash of the doc_id deals each class into blocks of about
    ``BLOCK_SHINGLES``. So a meeting may hold any share of the documents: it is only
    summed, never sorted. Blocks whose sizes allow links share a tile.
    """
    classed = candidates.withColumn("size_class", F.floor(F.log2("n_shingles")))
    sums = classed.groupBy("meeting", "size_class").agg(F.sum("n_shingles").alias("shingles"))
    # At most 64 classes a meeting.
    whole = F.sum("shingles").over(Window.partitionBy("meeting"))
    large = sums.withColumn("whole", whole).where(F.col("whole") > BLOCK_SHINGLES).select(
        "meeting", "size_class", F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("dealt")
    )
    dealt_block = F.shiftleft("size_class", 40) + F.pmod(F.xxhash64("doc_id"), "dealt")
    blocks = classed.join(large, ["meeting", "size_class"], "left").select(
        "doc_id", "n_shingles", "meeting", F.coalesce(dealt_block, F.lit(0)).alias("block")
    )
    ranges = blocks.groupBy("meeting", "block").agg(
        F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high")
    )
    smaller = ranges.select("meeting", F.col("block").alias("i"), F.col("high").alias("_high"))
    larger = ranges.select("meeting", F.col("block").alias("j"), F.col("low").alias("_low"))
    pairs = smaller.join(larger, "meeting").where(
        (F.col("i") <= F.col("j")) & (F.col("_low") * percent <= F.col("_high") * 100)
    )
    members = pairs.select("meeting", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return blocks.join(members, ["meeting", "block"]).select("doc_id", "block", "meeting", "i", "j")


def _meetings(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(``a``, ``b``): ties between the hashes of sets that agree in a part and can be alike.

    ``parts`` has the sets' parts, ``sets`` their sizes and bitmaps. Sets that can
    link are connected by ties. Groups of up to ``CROWD`` sets are compared here, each
    combination of sets once, however many parts they agree in. A larger group is tied
    together as it is, so that no task has to compare it.
    """
    by_hash = Window.partitionBy("part").orderBy("hash")
    near = parts.select("*", F.lag("hash").over(by_hash).alias("_before"), F.lead("hash").over(by_hash).alias("_after"))
    # Most parts belong to one set and end here.
    shared = near.where((F.col("_before") != F.col("hash")) | (F.col("_before").isNull() & F.col("_after").isNotNull()))
    part = Window.partitionBy("part")
    crowded = F.max("crowded").over(part) | (F.count("*").over(part) > CROWD)
    groups = settled(
        shared.select("part", "hash", F.min("hash").over(part).alias("first"), crowded.alias("crowded"))
    )
    crowds = groups.where(F.col("crowded") & (F.col("first") != F.col("hash"))).select("first", "hash")
    small = groups.where(~F.col("crowded")).groupBy("part").agg(F.sort_array(F.collect_list("hash")).alias("members"))
    members = small.select("members").where(F.size("members") > 1).distinct().select(
        F.xxhash64("members").alias("group"), F.explode("members").alias("hash")
    )
    described = members.join(sets, "hash").select("group", "hash", "n_shingles", "bitmap")
    compared = described.repartition("group").sortWithinPartitions("group").mapInArrow(_alike(percent), "a long, b long")
    return compared.union(crowds)


def similar_documents(
    documents: DataFrame, words: int = WORDS, percent: int = PERCENT, counted: bool = False
) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every document, and ``n_links`` if ``counted``.

    ``documents`` needs a unique bigint ``doc_id`` and ``text``. Words are
    separated by white space and compared with A-Z lowered. ``n_shingles`` counts
    the distinct runs of ``words`` words; a text with fewer words is one run.
    Documents link when ``100 * shared >= percent * all`` of their runs.
    ``component_id`` is the smallest doc_id that links lead to, ``n_links`` the number
    of other documents that a document links with itself. Null, empty and
    blank texts have no runs and link with nothing, nor do rows without a
    doc_id. An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = settled(
        texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, hash long, check long, bitmap binary")
    )
    filled = described.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    distinct = filled.groupBy("hash", "check").agg(
        F.min("doc_id").alias("first_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bitmap").alias("bitmap"),
        F.count("*").alias("copies"),
    )
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(texts, words))
    parts = texts.select("text").mapInArrow(
        _meet(words, percent, common, CROWD), "part long, hash long, crowded boolean"
    )
    meetings = connected_components(_meetings(parts, distinct, percent))
    members = meetings.union(meetings.select("component", "component")).distinct()
    candidates = settled(
        distinct.join(members, distinct["hash"] == members["node"]).select(
            F.col("first_id").alias("doc_id"), "n_shingles", "copies", F.col("component").alias("meeting")
        )
    )
    tiles = texts.join(candidates.select("doc_id", "copies"), "doc_id").join(_tiles(candidates, percent), "doc_id")
    links = tiles.groupBy("meeting", "i", "j").applyInArrow(
        _compare(words, percent, counted), "a long, b long, links long"
    )
    if counted:
        links = settled(links)
    components = connected_components(links)
    classes = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        "hash", "check", "first_id", "copies", F.coalesce("component", "first_id").alias("component_id")
    )
    if counted:
        # Each pair of sets meets in one tile; equal sets link as well.
        sums = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        classes = classes.join(sums, "first_id", "left").withColumn("n_links", n_links)
    linked_rows = described.join(classes, ["hash", "check"], "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull() | F.col("component_id").isNull()
    columns = [
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    ]
    if counted:
        columns.append(F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"))
    return linked_rows.select(*columns)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their runs of three words, and each document's number of links."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(documents, words=3, percent=90, counted=True)
