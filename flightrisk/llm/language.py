"""Language of a text: its family first, then the language within the family.

Families differ in many letter groups, languages of one family in few. So one
set of linear support vector classifiers, one for each two families, picks the
family, and another set, one for each two languages of that family, picks the
language. Related languages are only ever compared with each other.

Texts are described by the shares of their three-byte letter groups, with
signs, digits and white space as one kind of gap and A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.linear_svm import Rows, fit_hinge, sampled
from flightrisk.llm.text_arrays import LOWER, text_blocks

#: Texts of one language that a model is fitted to, at most about this many.
SAMPLE_ROWS = 1_000
WIDTH = 1 << 16
SCALE = 100.0
UNDETERMINED = "und"

#: ISO 639-1 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro", "sc"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu", "se"],
    "celtic": ["br", "cy", "ga", "gd", "gv", "kw"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "semitic": ["am", "ar", "he", "mt", "ti"],
    "austronesian": ["id", "jv", "mg", "mi", "ms", "su", "tl"],
}

_GAP = LOWER.copy()
_GAP[:128][~((LOWER[:128] >= 97) & (LOWER[:128] <= 122))] = 32


def letter_groups(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The column of each byte's group: itself, the byte before and the byte after, within its text."""
    middle = _GAP[data].astype(np.uint32)
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = 32
    after[offsets[filled + 1] - 1] = 32
    groups = (before << np.uint32(16)) | (middle << np.uint32(8)) | after
    return ((groups * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32)


@dataclass
class OneVersusOne:
    """A linear classifier for each two of ``names``; the name that wins most comparisons is chosen."""

    names: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def choose(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's number for each row, and its narrowest win (negative if it lost a comparison)."""
        votes = np.zeros((len(margins), len(self.names)))
        narrowest = np.full(votes.shape, 9.0)
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            margin = margins[:, k] + self.biases[k]
            # The bounded part of the margin decides between equal numbers of wins.
            votes[:, a] += (margin > 0) + np.tanh(margin) / 100
            votes[:, b] += (margin <= 0) - np.tanh(margin) / 100
            narrowest[:, a] = np.minimum(narrowest[:, a], margin)
            narrowest[:, b] = np.minimum(narrowest[:, b], -margin)
        winner = votes.argmax(axis=1)
        return winner, narrowest[np.arange(len(margins)), winner]


def _fit_pairs(rows: Rows, names: np.ndarray) -> OneVersusOne:
    own = sorted(set(names.tolist()))
    fits = []
    for a, b in combinations(own, 2):
        picked = np.flatnonzero((names == a) | (names == b))
        fits.append(fit_hinge(rows.take(picked), names[picked] == a, WIDTH, cost=10.0))
    weights = np.array([w for w, _ in fits], np.float32).reshape(len(fits), WIDTH) * SCALE
    return OneVersusOne(own, weights, np.array([b for _, b in fits]))


@dataclass
class LanguageModel:
    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language and score (0 to 1) of each text."""
        groups, sizes = letter_groups(data, offsets), np.diff(offsets)
        filled = np.flatnonzero(sizes)

        def margins(model: OneVersusOne) -> np.ndarray:
            out = np.zeros((len(sizes), len(model.weights)))
            for k, weights in enumerate(model.weights):
                if len(filled):
                    sums = np.add.reduceat(weights[groups], offsets[filled], dtype=float)
                    out[filled, k] = sums / sizes[filled]
            return out

        names, wins = np.full(len(sizes), UNDETERMINED, object), np.full(len(sizes), -9.0)
        if self.families.names:
            family, family_win = self.families.choose(margins(self.families))
            for f, name in enumerate(self.families.names):
                rows = np.flatnonzero(family == f)
                if len(rows):
                    model = self.languages[name]
                    language, win = model.choose(margins(model)[rows])
                    names[rows] = np.array(model.names, object)[language]
                    wins[rows] = np.minimum(family_win[rows], win)
        return names, 1 / (1 + np.exp(-2 * wins))


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Fit to a (text, lang) table of bounded size; letter groups are counted in Spark's tasks."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0)):
                groups, columns, values = letter_groups(data, offsets), [], []
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    own, counts = np.unique(groups[a:b], return_counts=True)
                    columns.append(own)
                    values.append((SCALE * counts / max(b - a, 1)).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns, pa.list_(pa.int32())),
                        pa.array(values, pa.list_(pa.float32())),
                        batch.column(1).slice(row, len(offsets) - 1),
                    ],
                    ["columns", "shares", "lang"],
                )

    found = (
        texts.select("text", "lang")
        .mapInArrow(shares, "columns array<int>, shares array<float>, lang string")
        .toArrow()
    )
    rows = Rows.of(*([np.asarray(x.values) for x in found.column(c)] for c in ("columns", "shares")))
    languages = np.array(found.column("lang").to_pylist(), object)
    family_of = {language: family for family, own in FAMILIES.items() for language in own}
    families = np.array([family_of.get(x, x) for x in languages], object)
    within = {}
    for family in sorted(set(families.tolist())):
        picked = np.flatnonzero(families == family)
        within[family] = _fit_pairs(rows.take(picked), languages[picked])
    return LanguageModel(_fit_pairs(rows, families), within)


def predict_language(df: DataFrame, model: LanguageModel) -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` of each whole text, in place of columns of those names.

    A null text, and one without any letter, is ``und`` with a score of 0, as
    is every text if the model has learned no language.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [sent.value.predict(data, offsets) for _, data, offsets in text_blocks(texts)]
        names = np.concatenate([n for n, _ in parts]) if parts else []
        scores = np.concatenate([s for _, s in parts]) if parts else []
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"]
        )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = df.withColumn("_lettered", lettered).withColumn("_found", predict("text"))
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("_lettered"), F.col("_found.name")).otherwise(UNDETERMINED),
            "score": F.when(F.col("_lettered"), F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_lettered", "_found")


def training_texts(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``sample_rows`` documents of each language, or all if it has fewer."""
    counts = documents.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], min(1.0, sample_rows / row["count"])).otherwise(share)
    return documents.where(F.col("lang").isNotNull() & sampled(F.col("doc_id"), share)).select("text", "lang")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs.

    A fifth of all documents, picked by the checksum of their id, is held out
    of learning.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(training_texts(documents.where(~held_out)))
    return predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
