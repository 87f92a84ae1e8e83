"""Finds license notices in texts by ordered signature rules.

Hundreds of regular expressions would be slow on every text. So a text is
searched only if it has one of a few stems, and then only for rules whose keyword it
holds. Several rules often match in one place: "GNU General Public License,
version 3" also holds the name without a version. A match inside another one
of the same or a stronger kind is suppressed.

Spark expressions do all the work; only places and labels are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightrisk.llm.license_rules import BASE_RULES, KINDS, RULES, Rule, parse_rules

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every match of a rule has one of these.
STEMS = ("licen", "spdx", "copyright", "gpl", "mpl", "asl 2", "al2", "cc by", "cc0", "creative", "permission",
         "redistribut", "advertising", "endorse", "altered source", "public domain", "publicdomain", "unencumbered",
         "same terms", "same license", "wtfpl", "open rail", "openrail", "reserved", "proprietary", "bsd", "mulan",
         "mozilla", "boost", "eclipse", "hereby grant", "scripts sil")
#: Stands before a match in the marked text; words never hold it.
_MARK = "\x01"


def _places(words: Column, pattern: Column) -> Column:
    """First word and number of words of each match of a pattern, in order."""
    marked = F.split(F.regexp_replace(words, pattern, F.lit(_MARK + "$0")), " ")
    at = F.transform(marked, lambda word, i: F.when(word.startswith(_MARK), i))
    sizes = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), lambda match: F.size(F.split(match, " ")))
    return F.arrays_zip(F.filter(at, lambda i: i.isNotNull()).alias("start"), sizes.alias("size"))


def _rule_table(rules: list[Rule]) -> Column:
    return F.array(*[
        F.struct(
            F.lit(r.label).alias("label"), F.lit(r.kind).alias("kind"), F.lit(r.rank).alias("rank"),
            F.lit(r.base).alias("base"), F.lit(r.keyword).alias("keyword"),
            F.lit(f"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"),
        )
        for r in rules
    ])


def find_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row for each match of a rule, and one without a match for every other document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Columns: ``doc_id``,
    ``n_words``, ``label``, ``kind`` (see ``KINDS``), ``base``, ``start`` (number of the first
    word, from 0), ``size`` (words) and ``kept``, false for a match that a stronger or
    longer one covers. A null or empty text has no words. Rows that repeat a doc_id are
    one document, in which equal matches count once. An empty table gives no rows.
    """
    table = _rule_table(parse_rules(RULES) + BASE_RULES if rules is None else rules)
    text = F.coalesce("text", F.lit(""))
    lowered = F.translate(text, CAPITALS, CAPITALS.lower())
    words = F.trim(F.regexp_replace(lowered, NO_WORD, " "))
    stem = F.lit(False)
    for part in STEMS:
        stem = stem | F.col("words").contains(part)
    candidates = F.filter(table, lambda rule: F.col("words").contains(rule["keyword"]))
    matches = F.flatten(F.transform(candidates, lambda rule: F.transform(
        _places(F.col("words"), rule["pattern"]),
        lambda place: F.struct(*[rule[c].alias(c) for c in ("label", "kind", "rank", "base")],
                               place["start"].alias("start"), place["size"].alias("size")))))
    found = documents.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                             words.alias("words"))
    found = found.select("doc_id", "n_words", F.explode_outer(F.when(stem, matches)).alias("match"))
    found = found.select("doc_id", "n_words", "match.*").withColumn("end", F.col("start") + F.col("size"))
    # A match that covers another one comes before it in this order.
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "rank", F.desc("base"), "label")
    same = F.lit(True)
    for column in ("start", "end", "rank", "base", "label"):
        same = same & F.lag(column).over(order).eqNullSafe(F.col(column))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for rank in range(len(KINDS)):
        reach = F.max(F.when((F.col("rank") == rank) & ~F.col("base"), F.col("end"))).over(before)
        covered = covered | F.coalesce((F.col("rank") >= rank) & (reach >= F.col("end")), F.lit(False))
    first = F.row_number().over(order) == 1
    judged = found.withColumns({"repeated": same & ~first, "kept": ~covered})
    return judged.where(~F.col("repeated")).select(
        "doc_id", "n_words", "label", "kind", "base", F.col("start").cast("long"), F.col("size").cast("long"),
        F.when(F.col("label").isNotNull(), F.col("kept")).alias("kept"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, with the places of three common phrases.

    ``score`` is the confidence of the strongest match, 0 without one.
    """
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    confidence = F.lit(0.0)
    for kind, value in KINDS.items():
        confidence = F.when(F.col("kind") == kind, value).otherwise(confidence)
    base, start = F.coalesce("base", F.lit(False)), F.col("start")
    labels = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, start)).alias("first_word"),
        F.max(F.when(base, start)).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base | F.col("kept")).alias("labels"),
        F.max(F.when(F.col("kept"), confidence).otherwise(0.0)).alias("score"),
    )
