"""From raw documents to training batches, in five stages.

Each stage reads all that the one before it kept, as a Parquet table, and its
decisions take effect: what it rejects or cuts is gone for the next one.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.decontamination import find_passages
from flightrisk.llm.language import UNDETERMINED, fit_languages, predict_language, training_texts
from flightrisk.llm.ngram_join import similar_documents
from flightrisk.llm.packing import pack_tokens
from flightrisk.llm.repeats import remove_repeats
from flightrisk.llm.tokens import RANKS_FILE
from flightrisk.session import shared_dir


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that can be told.

    These are texts without a letter, null and empty ones included, and texts
    whose best language still loses a comparison with another one.
    """
    found = predict_language(docs, fit_languages(training_texts(docs)))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Near duplicates share four fifths of their runs of five words.
    """
    first = similar_documents(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; drop documents with nothing left."""
    cut = remove_repeats(docs, whole_characters=True).where(F.octet_length("kept") > 0)
    text = F.decode("kept", "UTF-8")
    kept = cut.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    other = docs.select([c for c in docs.columns if c not in ("text", "n_chars")])
    return other.join(kept, "doc_id").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode all documents and deal their tokens into training batches.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; tables between them go to the folder in spark.checkpoint.dir."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
