"""Quality scores from n-gram indicators, weighted by naive Bayes, in a linear hinge-loss model.

Which n-grams occur in a text matters, not how often. Each indicator is scaled
by how much likelier it is in good texts than in bad ones (the log ratio of its
smoothed class counts), and a linear support vector classifier is fitted to
the scaled indicators.

N-grams are taken over words and over their shapes. A shape keeps the order of
lower-case letters, capitals, digits and signs and drops their number, so
``word%%%`` and ``other%%%`` agree; a word that repeats the one before has a
shape of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.linear_svm import Rows, fit_hinge, fit_odds, sampled
from flightrisk.llm.text_arrays import LOWER, mix, prefix_hash, span_hash, text_blocks, word_spans

#: Labelled texts that a model is fitted to, at most about this many; all of them if there are fewer.
SAMPLE_ROWS = 12_000
WIDTH = 1 << 18
SHAPE_GRAMS = 3
GOOD = 0.7

#: Letters (other alphabets' included) as a, capitals as A, digits as 0, other bytes as they are.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[128:] = _SHAPE[97:123] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48


def ngram_indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the n-grams that occur in each text, end to end, and where each text's begin."""
    starts, ends, text = word_spans(data, offsets)
    words = span_hash(prefix_hash(LOWER[data]), starts, ends)
    shaped = _SHAPE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = shaped[1:] != shaped[:-1]
    kept[starts] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    shapes = span_hash(prefix_hash(shaped[kept]), place[starts], place[ends])
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    shapes[again] = 1
    grams, owners = [mix(words + np.uint64(1))], [text]
    for n in range(1, SHAPE_GRAMS + 1):
        run = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for k in range(n):
            run = mix(run * np.uint64(3) + shapes[k : k + len(run)])
        same = text[: len(run)] == text[n - 1 :][: len(run)]
        grams.append(mix(run[same] + np.uint64(n + 1)))
        owners.append(text[: len(run)][same])
    codes = np.concatenate(owners) * WIDTH + (np.concatenate(grams) % np.uint64(WIDTH)).astype(np.int64)
    codes = np.sort(codes)
    codes = codes[np.concatenate([[True], codes[1:] != codes[:-1]])] if len(codes) else codes
    return codes % WIDTH, np.searchsorted(codes, np.arange(len(offsets)) * WIDTH)


@dataclass
class QualityModel:
    """Column weights (naive Bayes ratio times fitted weight), bias, and the way from margins to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, columns: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[columns], dtype=float)])
        size = np.sqrt(np.maximum(np.diff(starts), 1))
        margins = (sums[starts[1:]] - sums[starts[:-1]]) / size + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def fit(columns: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit to each text's indicator columns and label.

    A fifth of the texts is kept out of the fit and sets the log odds. With
    no texts, or only one label among them, every text gets the same score.
    """
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(WIDTH), 0.0, 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(1).permutation(len(good))
    kept_out, fitted = np.sort(order[: len(good) // 5]), np.sort(order[len(good) // 5 :])
    if good[fitted].all() or not good[fitted].any():
        # Too few texts of one label to keep any out.
        kept_out = fitted = np.arange(len(good))
    counts = [
        np.bincount(np.concatenate([columns[k] for k in fitted if good[k] == side]), minlength=WIDTH) + 1.0
        for side in (True, False)
    ]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    rows = Rows.of(columns, [ratio[c] / np.sqrt(max(len(c), 1)) for c in columns])
    weights, bias = fit_hinge(rows.take(fitted), good[fitted], WIDTH)
    slope, offset = fit_odds(rows.take(kept_out).dot(weights) + bias, good[kept_out])
    return QualityModel((weights * ratio).astype(np.float32), bias, slope, offset)


def fit_quality(texts: DataFrame) -> QualityModel:
    """Fit to a (text, good) table of bounded size; indicators are found in Spark's tasks."""

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0)):
                columns, starts = ngram_indicators(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(columns, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [lists, batch.column(1).slice(row, len(offsets) - 1)], ["columns", "good"]
                )

    found = (
        texts.select("text", "good")
        .mapInArrow(indicators, "columns array<int>, good boolean")
        .toArrow()
    )
    columns = [np.asarray(c.values) for c in found.column("columns")]
    return fit(columns, np.array(found.column("good").to_pylist(), bool))


def score_quality(df: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """(``key``, ``score``) for every row: 0 to 1, higher for better texts.

    Whole texts are scored. Null, empty and blank texts have no n-grams and
    all get the same score.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [sent.value.scores(*ngram_indicators(d, o)) for _, d, o in text_blocks(batch.column(1))]
            scores = np.concatenate(parts) if parts else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], [key, "score"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "text").mapInArrow(score, f"`{key}` {kind}, score double")


def classify_quality(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every document, learned from the labelled ones.

    A quarter of all documents, picked by the checksum of their id, is held
    out of learning. ``predicted`` is 1 from a score of 0.7.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = labels.where(~held_out & F.col("quality").isNotNull()).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    share = min(1.0, sample_rows / max(known.count(), 1))
    learned = known.where(sampled(F.col("doc_id"), F.lit(share)))
    # At most about sample_rows ids and flags are broadcast.
    model = fit_quality(documents.select("doc_id", "text").join(F.broadcast(learned), "doc_id"))
    return score_quality(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
