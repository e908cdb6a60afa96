"""Chat training examples: every assistant turn becomes one, with all earlier turns as its context.

A turn is written as ``<|turn|>role``, a line break, the text and ``<|end|>``.  Inside
texts and roles ``<|`` is escaped, so control strings cannot be forged and every text
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """A null counts as empty."""
    marked = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    return F.replace(marked, F.lit("<|"), F.lit("\\l|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l|"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def _opening(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(TURN), role, F.lit("\n"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (number of the last turn, from 1), ``text``,
    ``loss_start`` and ``loss_end`` (code points, end exclusive): only that part, the
    text of the last turn, is to be trained.  A conversation that does not end with an
    assistant's turn has one more example without a trained part, so that no turn is
    lost.  Turns are ordered by ``turn``, ties by role and text, nulls first; repeated
    rows are turns of their own; null roles and texts count as empty; rows with a null
    ``conv_id`` form one conversation; other columns are ignored; no rows give no rows.
    """
    talks = (turns.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    written = F.transform("turns", lambda t: F.concat(_opening(t), escape(t["text"]), F.lit(END)))
    trained = F.transform("turns", lambda t, i: F.when(
        (t["role"] == TRAINED_ROLE) | (i == F.size("turns") - 1), i + 1))
    examples = (talks.select("conv_id", "turns", written.alias("written"),
                             F.explode(F.array_compact(trained)).alias("example"))
                .select("conv_id", "example", F.element_at("turns", F.col("example")).alias("last"),
                        F.array_join(F.slice("written", F.lit(1), F.col("example") - 1), "").alias("context")))
    opening, reply = _opening(F.col("last")), escape(F.col("last.text"))
    start = F.length("context") + F.length(opening)
    is_trained = F.coalesce(F.col("last.role") == TRAINED_ROLE, F.lit(False))
    return examples.select(
        "conv_id", "example", F.concat("context", opening, reply, F.lit(END)).alias("text"),
        F.when(is_trained, start).alias("loss_start"),
        F.when(is_trained, start + F.length(reply)).alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of structs of ``role`` and ``text``."""
    parts = F.split(text, r"\Q" + END + r"\E")
    opened = F.slice(parts, F.lit(1), F.size(parts) - 1)
    head = len(TURN) + 1
    return F.transform(opened, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1).substr(F.lit(head), F.length(p)),
                           F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(p.substr(F.locate("\n", p) + 1, F.length(p))).alias("text")))


def trained_text(example: DataFrame) -> Column:
    """The unescaped text under an example's loss mask; null if nothing is trained."""
    return unescape(example["text"].substr(example["loss_start"] + 1, example["loss_end"] - example["loss_start"]))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say when they are read back, as counts and digests.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break
    of every turn), ``loss_chars`` and ``loss_sha256`` (all trained text in order) and
    ``formatted_chars`` (of all examples).
    """
    read = examples.select("conv_id", "example", "text", trained_text(examples).alias("reply"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"))
    said = whole.select("conv_id", "formatted_chars", read_turns(F.col("text")).alias("turns"),
                        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("loss"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return said.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
