"""Finds benchmark passages in documents, edited ones included.

Every run of 80 bytes of a benchmark item is a passage. A region of a document
that matches a passage within ``k`` edits shares a known least number of
q-grams (runs of q bytes) with it: each edit destroys q of them at most.
Shared q-grams of one match lie on neighbouring diagonals (position in the
document less position in the item), so they are looked for in overlapping
bands of diagonals. Stretches of items with enough of them close together are
aligned with the document inside their band, all their passages in one go, and
only passages within the edit budget count.

Texts are compared in lower case, with every run of signs and white space as
one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.text_arrays import mix, prefix_hash, span_hash, text_blocks

Q = 12
PASSAGE = 80
EDITS = 4
#: Neighbouring diagonals that are searched together. A match spreads over EDITS + 1 of them
#: at most, which one of two overlapping bands holds.
BAND = 2 * (EDITS + 1)
#: Benchmark text that is searched for at a time; more text takes more passes over the documents.
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22
#: No q-gram of a match is further from its ends than this.
REACH = PASSAGE + BAND + Q
#: Pairs of equal q-grams, and regions, that are worked on at a time.
PAIRS, REGIONS = 1 << 21, 1 << 13

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[:128][~np.array([chr(c).isalnum() for c in range(128)])] = 32


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable bytes of each text, their offsets, and where each byte stood before."""
    mapped = _PLAIN[data]
    kept = mapped != 32
    starts = offsets[:-1][np.diff(offsets) > 0]
    kept[1:] |= mapped[:-1] != 32
    kept[starts] = mapped[starts] != 32
    place = np.concatenate([[0], np.cumsum(kept)])
    return mapped[kept], place[offsets], np.flatnonzero(kept)


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes from each position on."""
    wide = data.astype(np.uint64)
    if len(wide) < Q:
        return wide[:0]
    two = wide[:-1] | wide[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return mix(eight[: len(wide) - Q + 1] * np.uint64(0x9E3779B97F4A7C15) + four[8:])


@dataclass
class PassageIndex:
    """Benchmark items, the q-grams that they hold, and the stretches in which they are aligned."""

    items: np.ndarray
    data: np.ndarray  # comparable bytes of all items, end to end
    offsets: np.ndarray
    owners: np.ndarray  # item of each byte
    grams: np.ndarray  # distinct q-grams, ascending
    starts: np.ndarray  # where each q-gram's places begin
    places: np.ndarray  # offset in ``data`` of each place
    maybe: np.ndarray  # whether any q-gram has these leading bits
    stretches: np.ndarray  # number of each item's first stretch

    @classmethod
    def build(cls, items: list[int], texts: list[str | None]) -> PassageIndex:
        kept, owners = [np.empty(0, np.uint8)], []
        for item, text in zip(items, texts, strict=True):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            data = plain(raw, np.array([0, len(raw)]))[0]
            data = data[: len(data) - (len(data) > 0 and data[-1] == 32)]
            if len(data) >= Q:
                kept.append(data)
                owners.append(item)
        lengths = np.array([len(k) for k in kept], np.int64)
        offsets = np.cumsum(lengths)
        lengths, data = lengths[1:], np.concatenate(kept)
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        every = qgrams(data)
        places = np.flatnonzero(owner[: len(every)] == owner[len(data) - len(every) :])
        places = places[np.argsort(every[places], kind="stable")]
        distinct, starts = np.unique(every[places], return_index=True)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[distinct >> np.uint64(64 - _FILTER_BITS)] = True
        passages = np.maximum(lengths - PASSAGE, 0) + 1
        return cls(
            np.array(owners, np.int64),
            data,
            offsets,
            owner,
            distinct,
            np.append(starts, len(places)),
            places,
            maybe,
            np.concatenate([[0], np.cumsum(-(-passages // PASSAGE))]),
        )

    def lengths(self) -> np.ndarray:
        """Bytes in a passage of each item."""
        return np.minimum(np.diff(self.offsets), PASSAGE)

    def budgets(self) -> np.ndarray:
        """Edits allowed in a passage of each item: in proportion to its length."""
        return self.lengths() * EDITS // PASSAGE

    def regions(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, stretch, first diagonal) of the bands that share enough q-grams for a match, a part at a time.

        A stretch holds the passages that start in the same ``PASSAGE`` bytes of an item.
        A band may come twice.
        """
        grams = qgrams(data)
        hits = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        which = np.searchsorted(self.grams, grams[hits])
        which[which == len(self.grams)] = 0
        same = self.grams[which] == grams[hits]
        hits, which = hits[same], which[same]
        inside = hits + Q <= offsets[np.searchsorted(offsets, hits, "right")]
        hits, which = hits[inside], which[inside]
        counts = self.starts[which + 1] - self.starts[which]
        if counts.sum() > PAIRS:
            telling = _telling(data, offsets, hits)
            hits, which, counts = hits[telling], which[telling], counts[telling]
        pairs, start = np.cumsum(counts), 0
        while start < len(hits):
            # Each part starts so far before the end of the last one that no match is cut.
            end = int(np.searchsorted(pairs, pairs[start] + PAIRS))
            end = max(end, int(np.searchsorted(hits, hits[start] + 2 * REACH)))
            found = self._bands(offsets, hits[start:end], which[start:end], counts[start:end])
            for k in range(0, len(found[0]), REGIONS):
                yield tuple(column[k : k + REGIONS] for column in found)
            start = int(np.searchsorted(hits, hits[end] - REACH)) if end < len(hits) else end

    def _bands(
        self, offsets: np.ndarray, hits: np.ndarray, which: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The regions of some hits, each of which has ``counts`` places in the items."""
        listed = np.repeat(self.starts[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        places = self.places[listed]
        # Offset by the length of all items, so that no diagonal is negative.
        step, shift = BAND // 2, len(self.data) + BAND
        band = (np.repeat(hits, counts) - places + shift) // step
        # Far enough apart that no passage reaches from one band into the next.
        width = len(self.data) + PASSAGE
        keys = np.unique(np.concatenate([band * width + places, (band - 1) * width + places]))
        place = keys % width
        item = self.owners[place]
        diagonal = keys // width * step - shift
        # A q-gram has more bytes than a band has diagonals, so this byte is in the q-gram's text.
        text = np.searchsorted(offsets, place + diagonal + BAND, "right") - 1
        lengths = self.lengths()
        least = np.maximum(lengths + 1 - Q * (self.budgets() + 1), 1)[item]
        last = np.arange(len(keys)) + least - 1
        first = np.flatnonzero(last < len(keys))
        last = last[first]
        enough = keys[last] - keys[first] <= lengths[item[first]] - Q
        enough &= (item[last] == item[first]) & (text[last] == text[first])
        first, last = first[enough], last[enough]
        item, text, diagonal = item[first], text[first], diagonal[first]
        # The passages that hold all these q-grams start between these two bytes of the item.
        begin, length = self.offsets[item], lengths[item]
        low = np.maximum(place[last] + Q - length - begin, 0) // PASSAGE
        high = np.minimum(place[first], self.offsets[item + 1] - length) - begin
        stretch = self.stretches[item] + np.stack([low, high // PASSAGE])
        found = np.unique(((diagonal + shift) * self.stretches[-1] + stretch) * len(offsets) + text)
        rest = found // len(offsets)
        return found % len(offsets), rest % self.stretches[-1], rest // self.stretches[-1] - shift

    def align(
        self, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, stretch: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(region, end in the items, edits, end in ``data``) of each passage within its edit budget.

        For each number of edits and each diagonal, ``run`` is the length of the
        longest part of the item that ends here and matches what ends there. A
        passage matches once a run is as long as it is.
        """
        item = np.searchsorted(self.stretches, stretch, "right") - 1
        length, budget = self.lengths()[item], self.budgets()[item]
        begin = self.offsets[item] + (stretch - self.stretches[item]) * PASSAGE
        end = np.minimum(begin + PASSAGE - 1 + length, self.offsets[item + 1])
        steps = np.arange(BAND)[:, None]
        low, high = offsets[text], offsets[text + 1]
        run = np.zeros((EDITS + 1, BAND, len(text)), np.int16)
        found = []
        for i in range(int((end - begin).max(initial=0))):
            place = begin + i
            at = place + diagonal + steps
            valid = (at >= low) & (at < high)
            same = valid & (data[np.clip(at, 0, len(data) - 1)] == self.data[np.minimum(place, len(self.data) - 1)])
            longer = run + np.int16(1)
            run = longer * same
            # Another byte in the text, none in the text, and one more in the text.
            np.maximum(run[1:], longer[:-1] * valid, out=run[1:])
            np.maximum(run[1:, :-1], longer[:-1, 1:], out=run[1:, :-1])
            for k in range(EDITS):
                np.maximum(run[k + 1, 1:], run[k, :-1] * valid[1:], out=run[k + 1, 1:])
            longest = run.max(axis=1)
            edits = (longest < length).sum(axis=0, dtype=np.int32)
            good = np.flatnonzero((edits <= budget) & (place < end))
            if len(good):
                best = run[edits[good], :, good].argmax(axis=1)
                found.append((good, place[good] + 1, edits[good], at[best, good] + 1))
        if not found:
            return (np.empty(0, np.int64),) * 4
        region, place, edits, ends = (np.concatenate(x) for x in zip(*found, strict=True))
        return region, place, edits, ends.clip(low[region] + 1, high[region])


def _telling(data: np.ndarray, offsets: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """The hits that can tell something new in texts that repeat themselves.

    A match depends on the bytes around it alone. So of the hits of a text with the same
    surroundings the first and the last are enough to find every passage, and
    the outermost place of each.
    """
    text = np.searchsorted(offsets, hits, "right") - 1
    around = span_hash(
        prefix_hash(data), np.maximum(hits - REACH, offsets[text]), np.minimum(hits + REACH, offsets[text + 1])
    )
    around = mix(around + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(around, return_index=True)[1]
    last = len(hits) - 1 - np.unique(around[::-1], return_index=True)[1]
    return np.union1d(first, last)


def _matches(index: PassageIndex, data, offsets, text, stretch, diagonal) -> pa.Table:
    """The passages found in some regions, once for each text, with their outermost places."""
    region, passage, edits, ends = index.align(data, offsets, text, stretch, diagonal)
    text, item = text[region], index.owners[passage - 1]
    starts = np.maximum(ends - index.lengths()[item], offsets[text])
    return _per_passage(
        pa.table({"text": text, "item": item, "passage": passage, "edits": edits, "start": starts, "end": ends})
    )


def _per_passage(found: pa.Table) -> pa.Table:
    key = ["text", "item", "passage"]
    found = found.group_by(key).aggregate([("edits", "min"), ("start", "min"), ("end", "max")])
    return found.select([*key, "edits_min", "start_min", "end_max"]).rename_columns([*key, "edits", "start", "end"])


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    ``documents`` needs ``key`` and ``text``, ``benchmark`` an integer
    ``item_id`` and ``text``; other columns are ignored. Columns: ``key``,
    ``item_id``, ``passages`` (how many match), ``edits`` (the fewest in one
    of them), ``start`` and ``end`` (UTF-8 bytes of the lower-cased text from the first
    match to the last). Every run of 80 bytes of an item is a passage and may have
    up to 4 edits, so a quote of 80 bytes is found wherever it starts; an item
    shorter than that is one passage with fewer edits. Null and empty texts,
    and items of under 12 bytes, match nothing. Texts of any length are searched whole; one
    that repeats itself, such as a long row of zeros, takes no more memory than others.

    Benchmarks of any size are searched for in blocks of bounded size.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, passages long, edits int, start long, end long"
    out = None
    for block in range(blocks):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        lowered = F.lower("text").alias("text")
        rows = chosen.where(F.col("item_id").isNotNull()).select("item_id", lowered).collect()
        index = spark.sparkContext.broadcast(
            PassageIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows])
        )
        found = documents.select(key, F.lower("text").alias("text")).mapInArrow(_search(index), schema)
        out = found if out is None else out.unionByName(found)
    return out


def _search(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = index.value
        for batch in batches:
            for row, raw, raw_offsets in text_blocks(batch.column(1)):
                data, offsets, origin = plain(raw, raw_offsets)
                if len(data) < Q or not len(passages.grams):
                    continue
                found = [
                    part
                    for regions in passages.regions(data, offsets)
                    if (part := _matches(passages, data, offsets, *regions)).num_rows
                ]
                if not found:
                    continue
                found = _per_passage(pa.concat_tables(found)).group_by(["text", "item"]).aggregate(
                    [("passage", "count"), ("edits", "min"), ("start", "min"), ("end", "max")]
                )
                starts, ends = found.column("start_min").to_numpy(), found.column("end_max").to_numpy()
                before = raw_offsets[found.column("text").to_numpy()]
                places = [pa.array(origin[starts] - before), pa.array(origin[ends - 1] + 1 - before)]
                keys = batch.column(0).take(pc.add(found.column("text"), row).combine_chunks())
                columns = [pa.array(passages.items[found.column("item").to_numpy()])]
                columns += [found.column(c) for c in ("passage_count", "edits_min")] + places
                yield from pa.Table.from_arrays(
                    [keys, *columns],
                    [batch.schema.names[0], "item_id", "passages", "edits", "start", "end"],
                ).combine_chunks().to_batches()

    return search


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return find_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
