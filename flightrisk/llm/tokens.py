"""Token counts of whole corpora under any context limit.

The corpus is encoded once and reduced to its exact histogram of encoded
lengths. Everything else follows from the histogram: the sum over all longer
documents, taken from the top down, tells how many documents a context limit
cuts and how many tokens are left, without touching a text again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


#: Runs of white space from this length on are cut out before the split, which would run out of stack.
LONG_SPACE = 1_000
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


class Encoder:
    """A byte-level vocabulary that encodes texts of any content."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        make = partial(tiktoken.Encoding, mergeable_ranks=table, special_tokens={})
        self._text = make("text", pat_str=SPLIT_PATTERN)
        self._piece = make("piece", pat_str=r"[\s\S]+")
        #: The first free number, which can end a text.
        self.end = max(table.values()) + 1

    def encode(self, text: str) -> list[int]:
        """Tokens of the whole text; strings that look like control tokens are ordinary text."""
        tokens, done = [], 0
        for run in _SPACES.finditer(text):
            # The pattern takes a run as one piece, but leaves its last character to a word that follows.
            end = run.end() - (run.end() < len(text))
            tokens += self._text.encode_ordinary(text[done : run.start()])
            tokens += self._piece.encode_ordinary(text[run.start() : end])
            done = end
        return tokens + self._text.encode_ordinary(text[done:])


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


def count_tokens(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``n_tokens``, the tokens of its whole text.

    ``ranks_path`` names a byte-level vocabulary as a file of ranks on the
    machine that starts the job; its content travels with the tasks. Strings
    that look like control tokens count as ordinary text. A null or empty
    text has no tokens. Texts are encoded whole, also those with very long runs of white space.
    """
    with open(ranks_path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(ranks.value).encode
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            counts = [len(encode_text(t.as_py())) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return df.select(text).mapInArrow(encode, "n_tokens long")


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Documents by exact length, with what a context limit of that length means.

    A row per ``n_tokens`` that occurs: ``documents`` of that length,
    ``documents_longer``, ``tokens_kept`` if every document is cut to
    ``n_tokens``, ``tokens_lost`` by that cut, and ``share_within``, the share
    of documents that fit (the quantile that this length is). An empty input
    gives no rows; rows without a length are not counted.

    The running sums go over the histogram, which has at most one row per
    length up to the longest document, however many documents there are.
    """
    counts = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("n_tokens"))
        .agg(F.count("*").alias("documents"))
    )
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    above = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("documents")
    return (
        counts.withColumn("documents_longer", F.coalesce(F.sum("documents").over(above), F.lit(0)))
        .withColumn("_tokens_longer", F.coalesce(F.sum(tokens).over(above), F.lit(0)))
        .withColumn("_within", F.sum("documents").over(up_to))
        .withColumn("_tokens_within", F.sum(tokens).over(up_to))
        .select(
            "n_tokens",
            "documents",
            "documents_longer",
            (F.col("_tokens_within") + F.col("n_tokens") * F.col("documents_longer")).alias("tokens_kept"),
            (F.col("_tokens_longer") - F.col("n_tokens") * F.col("documents_longer")).alias("tokens_lost"),
            (F.col("_within") / (F.col("_within") + F.col("documents_longer"))).alias("share_within"),
        )
    )


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Totals for any context limits, whether or not a document has that length.

    A row per limit: ``context_limit``, ``documents``, ``documents_cut``,
    ``total_tokens`` without a limit and ``tokens_kept`` under it.
    """
    spark = histogram.sparkSession
    wanted = spark.createDataFrame([(int(x),) for x in limits], "context_limit long")
    length, rows = F.col("n_tokens"), F.col("documents")
    sums = []
    for limit in limits:
        limit = int(limit)
        sums += [
            F.sum(F.when(length > limit, rows).otherwise(0)).alias(f"cut_{limit}"),
            F.sum(F.least(length, F.lit(limit)) * rows).alias(f"kept_{limit}"),
        ]
    total = histogram.agg(F.sum(rows).alias("documents"), F.sum(length * rows).alias("total_tokens"), *sums)
    pick = lambda name: F.coalesce(
        *[F.when(F.col("context_limit") == int(x), F.col(f"{name}_{int(x)}")) for x in limits], F.lit(0)
    )
    return wanted.join(F.broadcast(total)).select(
        "context_limit",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        pick("cut").alias("documents_cut"),
        F.coalesce("total_tokens", F.lit(0)).alias("total_tokens"),
        pick("kept").alias("tokens_kept"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """The token length histogram of all documents, under a byte-level vocabulary of 50,256 tokens.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the
    environment variable TOKENIZER_DIR.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return length_histogram(count_tokens(documents, ranks))
