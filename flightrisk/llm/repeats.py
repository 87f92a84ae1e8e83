"""Removes passages that an earlier document already has.

A byte goes if a string of 50 bytes covers it that also starts in a document
with a smaller doc_id. Repeated strings are found by merging the
Burrows-Wheeler transforms of text shards (see ``interleave``).

The corpus is never sorted as a whole. Of the 20-byte strings in a string of
50 bytes, the one with the smallest hash is its key. Equal strings have equal
keys, and neighbouring strings mostly share theirs, so a text falls into
pieces of a few dozen strings with one key each. Pieces whose key occurs in a
single document cannot repeat; the others are brought together by key, each
different piece once, and their transforms are merged.

A very common string can be the key of any number of different pieces. Such
crowded keys are found in a sample of the texts. Their pieces are spread over all
tasks, and their strings are matched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightrisk.llm.components import settled
from flightrisk.llm.interleave import MERGE_BYTES, repeated_strings
from flightrisk.llm.text_arrays import mix, prefix_hash, span_hash, text_blocks

LENGTH = 50
KEY = 20
_KEYS = LENGTH - KEY + 1
#: A piece is sent as its start times this, plus its number of strings.
_PACK = 64
#: A key is crowded if more than this share of the sampled pieces have it; so there are at most 1 / CROWDED of them.
CROWDED = 1e-3
#: Share of the texts in which crowded keys are looked for, and the pieces that such a key has there at least.
SAMPLE, SAMPLE_PIECES = 0.01, 16

PIECES = "key long, first_id long, last_id long, string binary, crowded boolean"
#: ``string`` and ``check`` are two hashes of a single string, null for runs of merged pieces.
OWNER_COLUMNS = ["hash", "offset", "size", "first_id", "last_id", "string", "check"]
OWNERS = ", ".join(f"{column} long" for column in OWNER_COLUMNS)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    known = 1
    while known * 2 <= width:
        values = np.minimum(values[:-known], values[known:])
        known *= 2
    return np.minimum(values[: len(values) - width + known], values[width - known :]) if width > known else values


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, text, start in ``data``, number of strings) of the pieces that hold all strings of ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none
    at = np.arange(len(data) - KEY + 1)
    keys = _sliding_minimum(span_hash(prefix_hash(data), at, at + KEY), _KEYS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(keys)]
    inside = np.arange(len(keys)) + LENGTH <= offsets[text + 1]
    begins = np.ones(len(keys), bool)
    begins[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(keys)))
    starts, sizes = starts[inside[starts]], sizes[inside[starts]]
    # Text that repeats itself can keep one key for long; such pieces are cut.
    parts = -(-sizes // _KEYS)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + number * _KEYS
    sizes = np.minimum(np.repeat(sizes, parts) - number * _KEYS, _KEYS)
    return keys[starts], text[starts], starts, sizes


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, doc_id, piece, known) rows; a key that documents of one batch share leaves it once."""
    for batch in batches:
        ids, found = batch.column(0).to_numpy(), []
        for row, data, offsets in text_blocks(batch.column(1)):
            key, text, start, size = pieces(data, offsets)
            found.append((key, ids[row + text], (start - offsets[text]) * _PACK + size))
        if not found:
            continue
        key, doc, piece = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((doc, key))
        key, doc, piece = key[order], doc[order], piece[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
        count = np.diff(np.append(first, len(key)))
        several = doc[first] != doc[first + count - 1]
        known = np.repeat(several, count)
        # Known rows need no company any more and are spread by a hash of their own.
        part = np.where(known, mix(key + doc.view(np.uint64) + piece.view(np.uint64)), key)
        lead = first[several]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([part, key[lead]]).view(np.int64)),
                pa.array(np.concatenate([doc, doc[lead]])),
                pa.array(np.concatenate([np.where(known, -piece, piece), np.zeros(len(lead), np.int64)])),
            ],
            ["part", "doc_id", "piece"],
        )


def _shared_pieces(texts: DataFrame) -> DataFrame:
    """(doc_id, pieces): for each document its pieces whose key another document has too."""
    keyed = texts.mapInArrow(_keyed, "part long, doc_id long, piece long")
    together = Window.partitionBy("part")
    shared = keyed.select(
        "doc_id",
        "piece",
        (F.min("doc_id").over(together) != F.max("doc_id").over(together)).alias("met"),
    ).where((F.col("piece") < 0) | (F.col("met") & (F.col("piece") > 0)))
    return shared.groupBy("doc_id").agg(F.collect_list(F.abs("piece")).alias("pieces"))


def _copies(texts: DataFrame) -> DataFrame:
    """(doc_id, n_bytes) of the texts of ``LENGTH`` bytes or more that an earlier document has word for word.

    All of their strings start in that document too, so however many copies
    there are, only the first one needs to be searched.
    """
    size = F.octet_length("text").cast("long")
    named = settled(
        texts.where(size >= LENGTH).select(
            "doc_id", size.alias("n_bytes"), F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("check")
        )
    )
    first = named.groupBy("hash", "check").agg(F.min("doc_id").alias("first_id"))
    return settled(named.join(first, ["hash", "check"]).where(F.col("doc_id") > F.col("first_id")).select("doc_id", "n_bytes"))


def _located(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """(bytes, doc_id, start in the text, start in bytes, number of strings, hash) of a batch's shared pieces."""
    ids, lists = batch.column(0).to_numpy(), batch.column(2)
    bounds, packed = lists.offsets.to_numpy(), lists.values.to_numpy()
    for row, data, offsets in text_blocks(batch.column(1)):
        own = packed[bounds[row] : bounds[row + len(offsets) - 1]]
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[row : row + len(offsets)]))
        inner, size = own // _PACK, own % _PACK
        start = inner + offsets[text]
        hashes = prefix_hash(data)
        yield data, hashes, ids[row + text], inner, start, size, span_hash(hashes, start, start + size + LENGTH - 1)


def _different(crowded: list[int]):
    """(key, first_id, last_id, string, crowded): each different piece of a batch, with the documents it lies between.

    A piece with a crowded key gets a key of its own.
    """

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, hashes, doc, _, start, size, name in _located(batch):
                if not len(name):
                    continue
                order = np.lexsort((doc, name))
                first = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
                last = doc[order[np.append(first[1:], len(order)) - 1]]
                order = order[first]
                start, length = start[order], size[order] + LENGTH - 1
                at = (start[:, None] + np.arange(_KEYS)).ravel()
                key = span_hash(hashes, at, at + KEY).reshape(-1, _KEYS).min(axis=1).view(np.int64)
                spread = np.isin(key, np.array(crowded, np.int64))
                ends = np.cumsum(length)
                strings = data[np.repeat(start - ends + length, length) + np.arange(ends[-1])]
                bounds = np.concatenate([[0], ends]).astype(np.int32)
                columns = [np.where(spread, name[order].view(np.int64), key), doc[order], last]
                string = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(strings)])
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), string, pa.array(spread)],
                    ["key", "first_id", "last_id", "string", "crowded"],
                )

    return different


def _crowded_keys(texts: DataFrame, shared: DataFrame) -> list[int]:
    """Keys of so many different pieces that one task should not merge them all.

    The sample only decides how work is spread, never what is found.
    """
    sample = texts.sample(SAMPLE, seed=0).join(shared, "doc_id").select("doc_id", "text", "pieces")
    counts = settled(
        sample.mapInArrow(_different([]), PIECES).groupBy("key").agg(F.count_distinct("string").alias("pieces"))
    )
    least = max(SAMPLE_PIECES, CROWDED * (counts.agg(F.sum("pieces")).head()[0] or 0))
    return [row.key for row in counts.where(F.col("pieces") > least).collect()]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, doc_id, start) of every shared piece."""
    for batch in batches:
        for _, _, doc, inner, _, _, name in _located(batch):
            columns = [pa.array(name.view(np.int64)), pa.array(doc), pa.array(inner)]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "start"])


def _merged(rows: pa.Table) -> pa.RecordBatch:
    """(hash, offset, size, first_id): runs of strings in a piece that a smaller doc_id has first.

    Pieces that no document after that one has are left out.
    """
    strings = rows.column("string").combine_chunks()
    # One block: the strings are merged together, however long they are.
    _, data, bounds = next(text_blocks(strings, 1 << 62))
    name = span_hash(prefix_hash(data), bounds[:-1], bounds[1:])
    order = np.argsort(name)
    begins = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]]))
    name = name[order[begins]]
    lowest = np.minimum.reduceat(rows.column("first_id").to_numpy()[order], begins)
    highest = np.maximum.reduceat(rows.column("last_id").to_numpy()[order], begins)
    _, data, bounds = next(text_blocks(strings.take(pa.array(order[begins])), 1 << 62))
    lengths = np.diff(bounds)
    number = repeated_strings(data, lengths, LENGTH)
    place = np.flatnonzero(number >= 0)
    number, piece = number[place], np.repeat(np.arange(len(lengths)), lengths)[place]
    owners = np.full(int(number.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owners, number, lowest[piece])
    owner = owners[number]
    begins = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1])]))
    size = np.diff(np.append(begins, len(owner)))
    used = owner[begins] < highest[piece[begins]]
    begins, size = begins[used], size[used]
    offset = place[begins] - bounds[piece[begins]]
    columns = [name[piece[begins]].view(np.int64), offset, size, owner[begins]]
    none = pa.nulls(len(offset), pa.int64())
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), none, none, none], OWNER_COLUMNS)


def _single_strings(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Every string of every piece, with the documents that the piece lies between."""
    first_id, last_id = rows.column(1).to_numpy(), rows.column(2).to_numpy()
    for row, data, bounds in text_blocks(rows.column(3)):
        hashes = prefix_hash(data)
        name = span_hash(hashes, bounds[:-1], bounds[1:]).view(np.int64)
        count = np.diff(bounds) - LENGTH + 1
        piece = np.repeat(np.arange(len(count)), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        start = bounds[piece] + offset
        middle, end = start + LENGTH // 2, start + LENGTH
        check = mix(span_hash(hashes, start, middle) * np.uint64(3) + span_hash(hashes, middle, end))
        string = span_hash(hashes, start, end)
        columns = [name[piece], offset, np.ones(len(piece), np.int64), first_id[row + piece], last_id[row + piece],
                   string.view(np.int64), check.view(np.int64)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], OWNER_COLUMNS)


def _owners_of_single_strings(strings: DataFrame) -> DataFrame:
    """(hash, offset, size, first_id): runs of strings in crowded pieces that a smaller doc_id has first."""
    name = ["string", "check"]
    # Both sides are written first, so that Spark can split the join of a string that is in very many pieces.
    places = settled(
        strings.groupBy("hash", "offset").agg(
            *[F.first(c).alias(c) for c in ("size", *name)],
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
    )
    owners = settled(places.groupBy(name).agg(F.min("first_id").alias("owner")))
    used = places.join(owners, name).where(F.col("owner") < F.col("last_id"))
    # Neighbours with one owner are one run, so a document meets a few runs for each of its pieces, not every string.
    piece = Window.partitionBy("hash", "owner").orderBy("offset")
    runs = used.withColumn("run", F.col("offset") - F.row_number().over(piece)).groupBy("hash", "owner", "run")
    return runs.agg(F.min("offset").alias("offset"), F.sum("size").alias("size")).select(
        "hash", "offset", "size", F.col("owner").alias("first_id")
    )


def _first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pieces, which come sorted by key, as soon as enough whole groups of one key are there."""
    waiting: list[pa.RecordBatch] = []
    held, last = 0, None
    for batch in batches:
        crowded = batch.column(4)
        if crowded.true_count:
            yield from _single_strings(batch.filter(crowded))
            batch = batch.filter(pc.invert(crowded))
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        size = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(3)).to_numpy())])
        changes = np.flatnonzero(np.concatenate([[last is not None and keys[0] != last], keys[1:] != keys[:-1]]))
        done = 0
        for change in changes:
            if held + size[change] - size[done] >= MERGE_BYTES:
                yield _merged(pa.Table.from_batches([*waiting, batch.slice(done, change - done)]))
                waiting, held, done = [], 0, int(change)
        waiting.append(batch.slice(done))
        held, last = held + size[-1] - size[done], keys[-1]
    if waiting:
        yield _merged(pa.Table.from_batches(waiting))


def _cut(whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for row, data, offsets in text_blocks(batch.column(1)):
                gone = np.zeros(len(data) + 1, np.int32)
                for i in range(len(offsets) - 1):
                    if lists[row + i].is_valid:
                        spans = lists[row + i].values
                        start = spans.field("start").to_numpy() + offsets[i]
                        np.add.at(gone, start, 1)
                        np.add.at(gone, start + spans.field("size").to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                if whole_characters and len(data):
                    lead = np.flatnonzero((data & 0xC0) != 0x80)
                    width = np.diff(np.append(lead, len(data)))
                    gone = np.repeat(np.logical_and.reduceat(gone, lead), width)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
                removed, spans = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(begins)])
                kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(kept)),
                        pa.array(np.diff(offsets)),
                        pa.array(np.diff(removed[offsets])),
                        pa.array(np.diff(spans[offsets])),
                        pa.array(kept, pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return cut


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Every document without the bytes that strings of 50 bytes of earlier documents cover.

    ``documents`` needs a unique bigint ``doc_id`` and ``text``. Columns:
    ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept`` (binary, the other bytes in order). All strings
    are judged on the given texts, and none reaches from one document into
    another. With ``whole_characters`` a character stays unless all of its bytes
    would go, so ``kept`` is valid UTF-8. A null text is empty. A row without a
    doc_id comes back whole and is not compared. An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())
    copies = _copies(named)
    originals = named.select("doc_id").join(copies, "doc_id", "left_anti")
    shared = settled(_shared_pieces(named).join(originals, "doc_id", "left_semi"))
    found = named.join(shared, "doc_id").select("doc_id", "text", "pieces")
    crowded = _crowded_keys(named, shared)
    strings = found.mapInArrow(_different(crowded), PIECES)
    by_key = strings.repartition("key").sortWithinPartitions("key")
    merged = settled(by_key.mapInArrow(_first_owners, OWNERS))
    owners = merged.where(F.col("string").isNull()).select("hash", "offset", "size", "first_id")
    if crowded:
        owners = owners.union(_owners_of_single_strings(merged.where(F.col("string").isNotNull())))
    places = found.mapInArrow(_occurrences, "hash long, doc_id long, start long")
    repeats = places.join(owners, "hash").where(F.col("first_id") < F.col("doc_id"))
    removed = repeats.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "size").union(
        copies.select("doc_id", F.lit(0).cast("long"), F.col("n_bytes") - LENGTH + 1)
    )
    spans = removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    whole = texts.where(F.col("doc_id").isNull()).select(
        "doc_id", "text", F.lit(None).cast("array<struct<start:bigint,size:bigint>>").alias("spans")
    )
    marked = named.join(spans, "doc_id", "left").select("doc_id", "text", "spans").union(whole)
    return marked.mapInArrow(
        _cut(whole_characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed, as a digest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
