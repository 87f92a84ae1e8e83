r"""Conversations as training strings, with a loss mask, and back again.

A run of turns by one role becomes one block::

    <|im_start|>assistant
    first text<|im_sep|>second text<|im_end|>

so adjacent turns of a role share a header, yet stay apart. Control strings
that occur inside a role or a text are broken up by a backslash after their
first character, and a backslash is doubled, so no text can end a turn or
start another one. ``unescape`` undoes exactly that.

All work is done by Spark expressions over one array of turns per
conversation. A conversation is one output row, so its turns must fit in a
task, as must the row itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Stands for a line feed in a role, whose header ends at the first real one.
ROLE_BREAK = "<|im_break|>"

#: Where a control string of this template or of other common ones goes on after its first character.
_CONTROL = r"(?<=<)(?=\|[a-z_]{1,32}\|>|/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"


def escape(text: Column) -> Column:
    r"""Double each backslash and put one inside every control string."""
    return F.regexp_replace(text, r"\\|" + _CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(df: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of (conv_id, turn, role, text) rows.

    ``formatted`` is the training string. ``segments`` cuts it into pieces
    (``text``, ``loss``) that give ``formatted`` when joined; ``loss`` is true
    for assistant texts only, not for the marks around them.

    Turns are sorted by turn, then role, then text, nulls first, so repeated
    turn numbers and repeated rows are all kept in a fixed order. A null role
    or text counts as empty. Rows with a null ``conv_id`` are one conversation.
    Other columns are ignored; an empty input gives no rows.
    """
    turns = df.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("turn"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    place = F.sequence(F.lit(0), F.size("turns") - 1)
    opens = lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])
    first = turns.withColumn("_first", F.filter(place, opens))
    blocks = F.transform(
        F.col("_first"),
        lambda start, k: F.struct(
            F.get("turns", start)["role"].alias("role"),
            F.slice(
                "turns", start + 1, F.coalesce(F.get("_first", k + 1), F.size("turns")) - start
            )["text"].alias("texts"),
        ),
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no_loss = F.lit(False)

    def segments(block: Column) -> Column:
        role = F.replace(escape(block["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
        head = F.concat(F.lit(START), role, F.lit("\n"))
        bodies = F.transform(
            block["texts"],
            lambda text, i: F.array(
                piece(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), no_loss),
                piece(escape(text), block["role"] == "assistant"),
            ),
        )
        return F.concat(F.flatten(bodies), F.array(piece(F.lit(END), no_loss)))

    merged = first.select("conv_id", blocks.alias("_blocks"))
    cut = merged.select("conv_id", F.flatten(F.transform("_blocks", segments)).alias("segments"))
    return cut.select(
        "conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted string holds, as they were before formatting."""

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_sep\|>", -1)
        role = F.substr(head, F.lit(len(START) + 1))
        role = unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    masked = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(masked, lambda s: unescape(s["text"])), "")
