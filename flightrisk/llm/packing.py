"""Batches with little padding: length buckets with the best possible bounds.

Rows of one batch are padded to one length. Rows are therefore batched with
rows of about their length, in buckets, and every row is padded to its
bucket's upper bound. Which bounds waste least follows from the histogram of
all lengths alone, by dynamic programming.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.components import settled
from flightrisk.llm.numbering import number_within
from flightrisk.llm.text_arrays import text_blocks
from flightrisk.llm.tokens import RANKS_FILE, encoder

CONTEXT = 8_192
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_bounds(lengths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding in total.

    ``lengths`` are distinct and ascending, with the number of rows of each.
    The last bound is the greatest length. No lengths give no bounds.
    """
    if not lengths:
        return []
    length, count = np.asarray(lengths, float), np.asarray(counts, float)
    rows = np.concatenate([[0], np.cumsum(count)])
    # With a bucket from i to j - 1 each row costs length[j - 1]; the tokens themselves cost the same in any cut.
    cost = np.concatenate([[0], rows[1:] * length])
    choices = []
    for _ in range(min(buckets, len(lengths)) - 1):
        best, choice = cost.copy(), np.zeros(len(cost), int)
        for j in range(1, len(cost)):
            totals = cost[:j] + (rows[j] - rows[:j]) * length[j - 1]
            choice[j] = totals.argmin()
            best[j] = totals[choice[j]]
        cost = best
        choices.append(choice)
    cuts = [len(lengths)]
    for choice in reversed(choices):
        cuts.append(int(choice[cuts[-1]]))
    return [int(lengths[j - 1]) for j in sorted(set(cuts)) if j]


def cut_to_context(df: DataFrame, context: int = CONTEXT) -> DataFrame:
    """(doc_id, piece, start, n_tokens) pieces of at most ``context`` tokens that make up each whole text.

    Tokens are those of a byte-level vocabulary: the UTF-8 bytes of the text
    and one that ends it, so null and empty texts have one token.
    """
    total = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 1
    last = F.floor((F.col("_total") - 1) / context)
    return (
        df.select("doc_id", total.alias("_total"))
        .select("doc_id", "_total", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * context).alias("start"),
            F.least(F.col("_total") - F.col("piece") * context, F.lit(context)).alias("n_tokens"),
        )
    )


def piece_bytes(df: DataFrame, context: int = CONTEXT) -> DataFrame:
    """(doc_id, piece, bytes): the UTF-8 bytes in each piece of ``cut_to_context``.

    The token that ends a text is not a byte, so a last piece has one byte fewer than tokens.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    last = F.floor(F.octet_length("_data") / context)
    return (
        df.select("doc_id", data.alias("_data"))
        .select("doc_id", "_data", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            F.substring("_data", (F.col("piece") * context + 1).cast("int"), F.lit(context)).alias("bytes"),
        )
    )


def pack(
    pieces: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, context: int = CONTEXT
) -> DataFrame:
    """Add each piece's ``bucket``, ``padded_tokens``, ``batch`` (within the bucket) and ``place`` (within the batch).

    A batch holds as many rows as fit in ``batch_tokens`` with their padding,
    one at least; only a bucket's last batch may hold fewer. Documents meet in
    a batch by chance, not by id. An empty input gives no rows.

    The driver sees the histogram only: at most ``context`` rows.
    """
    found = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    if found and found[-1]["n_tokens"] > context:
        raise ValueError(f"pieces must have at most {context} tokens")
    bounds = best_bounds([r["n_tokens"] for r in found], [r["count"] for r in found], buckets)
    bucket, capacity = F.lit(0), F.lit(1)
    for k, (below, bound) in enumerate(pairwise([0, *bounds])):
        bucket = F.when(F.col("n_tokens") > below, k).otherwise(bucket)
        capacity = F.when(F.col("bucket") == k, max(1, batch_tokens // bound)).otherwise(capacity)
    padded = F.get(F.array(*map(F.lit, bounds)).cast("array<bigint>"), F.col("bucket"))
    numbered = number_within(
        pieces.withColumn("bucket", bucket), "bucket", [F.col("doc_id"), F.col("piece")], "_slot"
    )
    return numbered.select(
        *pieces.columns,
        "bucket",
        padded.alias("padded_tokens"),
        F.floor(F.col("_slot") / capacity).alias("batch"),
        (F.col("_slot") % capacity).alias("place"),
    )


def token_pieces(df: DataFrame, ranks_path: str, context: int = CONTEXT) -> DataFrame:
    """(``doc_id``, ``piece``, ``start``, ``n_tokens``, ``tokens``): each whole text encoded and cut to the context.

    ``ranks_path`` names a byte-level vocabulary of less than 65,536 tokens (see ``tokens.count_tokens``).
    The first number that it leaves free ends each text, so null and empty texts have one token.
    ``tokens`` holds two bytes a token, the lower one first, as training files do.
    """
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    kind = df.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = encoder(ranks.value)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                encoded = [
                    np.array([*found.encode(data[a:b].tobytes().decode()), found.end], "<u2")
                    for a, b in pairwise(offsets)
                ]
                pieces = np.array([-(-len(ids) // context) for ids in encoded])
                piece = np.concatenate([np.arange(n) for n in pieces])
                lengths = [min(context, len(ids) - k) for ids in encoded for k in range(0, len(ids), context)]
                parts = [ids[k : k + context].tobytes() for ids in encoded for k in range(0, len(ids), context)]
                rows = pa.array(first + np.repeat(np.arange(len(pieces)), pieces))
                columns = [pa.array(piece), pa.array(piece * context), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), *columns], ["doc_id", "piece", "start", "n_tokens", "tokens"]
                )

    schema = f"doc_id {kind}, piece long, start long, n_tokens long, tokens binary"
    return df.select("doc_id", "text").mapInArrow(cut, schema)


def pack_tokens(df: DataFrame, ranks_path: str, context: int = CONTEXT) -> DataFrame:
    """Training batches of whole encoded texts: ``pack`` over ``token_pieces``, each piece with its tokens.

    Texts are encoded once. The tokens join their places at the end, so that
    numbering sorts none. Repeated rows are packed as often as they occur.
    """
    pieces = settled(token_pieces(df, ranks_path, context)).withColumn("row_id", F.monotonically_increasing_id())
    placed = pack(pieces.drop("tokens"), context=context)
    return placed.join(pieces.select("row_id", "tokens"), "row_id").drop("row_id")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training batches of all documents: every token of every text, in pieces of at most 8,192.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
