"""Conversations as training examples: one for each assistant turn, with all turns before it as context.

A turn is written as ``<s>role``, a line break, the text and ``</s>``. Control strings inside a text get a backslash
after their first character, in addition to any that stand there already, so that every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import stored

BEGIN, END = "<s>", "</s>"
TRAINED_ROLE = "assistant"
_REST = r"(?=\\*(?:/?s>|/?INST\]))"  # what follows the first character of <s>, </s>, [INST] and [/INST]


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _REST, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _REST, "$1")


def _one_line(role: Column) -> Column:
    r"""A role without line breaks: each becomes ``\n``, and a backslash ``\b``."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _with_breaks(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def _concat(strings: Column) -> Column:
    return F.array_join(strings, "")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn of each conversation, and one for turns that no assistant turn follows.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. ``text`` of an example is the formatted conversation up to its
    ``target_turn`` (its place, from 0); only the ``loss_length`` characters from ``loss_start`` (from 0) are trained
    on: the reply itself. The row for turns after the last reply has no target, so that no turn is lost. ``complete``
    marks the row that holds the whole conversation. A null text or role is empty.
    Turns with the same number keep all their rows, in order of role and text. An empty table gives no examples.
    """
    role = F.coalesce("role", F.lit(""))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    head = F.transform("turns", lambda t: F.concat(F.lit(BEGIN), escaped(_one_line(t["role"])), F.lit("\n")))
    body = F.transform("turns", lambda t: escaped(t["text"]))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda k: (F.get("turns", k)["role"] == TRAINED_ROLE) | (k == last))
    rows = turns.select("conv_id", F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"), head.alias("head"),
                        body.alias("body"), last.alias("last"), F.explode(targets).alias("place"))
    place, trained = F.col("place"), F.get("trained", F.col("place"))
    whole = F.zip_with("head", "body", lambda h, b: F.concat(h, b, F.lit(END)))
    context = F.concat(_concat(F.slice(whole, F.lit(1), place)), F.get("head", place))
    rows = rows.select("conv_id", place.alias("place"), trained.alias("trained"), context.alias("context"), F.get("body", place).alias("reply"),
                       (place == F.col("last")).alias("complete"))
    return rows.select(
        "conv_id", F.when(F.col("trained"), F.col("place")).alias("target_turn"), F.concat("context", "reply", F.lit(END)).alias("text"),
        F.char_length("context").alias("loss_start"), F.when(F.col("trained"), F.char_length("reply")).otherwise(0).alias("loss_length"), "complete")


def read_back(examples: DataFrame) -> DataFrame:
    """What the written examples of each conversation hold: its turns, the text that is trained on, and their size."""
    parts = F.filter(F.split("text", END), lambda p: F.char_length(p) > 0)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.concat(_with_breaks(unescaped(F.substring(part, F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1))), F.lit("\n"),
                        unescaped(F.substring(part, line + 1, F.char_length(part))), F.lit("\n"))

    reply = unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    rows = examples.select(
        "conv_id", F.when(F.col("complete"), F.size(parts)).alias("n_turns"), F.when(F.col("complete"), F.sha2(_concat(F.transform(parts, turn)), 256)).alias("turns_sha256"),
        F.when(F.col("target_turn").isNotNull(), F.struct("target_turn", reply.alias("reply"))).alias("trained"), F.char_length("text").alias("chars"))
    trained = _concat(F.transform(F.sort_array(F.collect_list("trained")), lambda t: t["reply"]))
    rows = rows.groupBy("conv_id").agg(F.max("n_turns").cast("bigint").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                                       trained.alias("trained"), F.sum("chars").alias("formatted_chars"))
    return rows.select("conv_id", "n_turns", "turns_sha256", F.char_length("trained").cast("bigint").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def format_and_read_back(conversations: DataFrame) -> DataFrame:
    """Write the training examples, then report each conversation as read from them."""
    return read_back(stored(training_examples(conversations)))
