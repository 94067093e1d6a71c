"""Chat transcripts as training examples, one for every assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape_controls(text: Column) -> Column:
    r"""Hides control strings: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_controls(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _format_turn(turn: Column) -> Column:
    # A role is percent-encoded, so it holds neither a line end nor a control string.
    return F.concat(
        F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"), escape_controls(turn["text"]), F.lit(TURN_END)
    )


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One training example for each assistant turn, with all earlier turns as context.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Columns of the result: ``conv_id``; ``example`` (0, 1,
    ...); ``formatted``, the turns up to and with the reply; ``loss_start`` and
    ``loss_chars``, the reply's place in it in code points, the only part to
    train on; ``closing``, true for the conversation's last example. Turns
    after the last reply, or a conversation without replies, come as a closing
    example with nothing to train on, so no turn is lost.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated
    rows are turns of their own. A null role or text counts as empty, rows
    with a null ``conv_id`` form one conversation, an empty table gives no
    rows. Examples repeat their context, as the format asks for: a
    conversation's output grows with the square of its own length. They are
    made one at a time, so a task holds one conversation and one example.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    numbered = whole.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("parts"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("reply"),
        F.size("turns").alias("n"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.col("n")),
        lambda i: F.element_at("reply", i) | (i == F.col("n")),
    )
    one = numbered.select("conv_id", "parts", "reply", "n", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("parts", F.col("end"))
    trained = F.element_at("reply", F.col("end"))
    head = F.length(F.lit(TURN_START + "assistant\n"))
    formatted = one.select(
        "conv_id",
        "example",
        F.array_join(F.slice("parts", 1, F.col("end")), "").alias("formatted"),
        F.length(last).alias("last_chars"),
        trained.alias("trained"),
        (F.col("end") == F.col("n")).alias("closing"),
    )
    total = F.length("formatted")
    return formatted.select(
        "conv_id",
        "example",
        "formatted",
        F.when(F.col("trained"), total - F.col("last_chars") + head).otherwise(total).alias("loss_start"),
        F.when(F.col("trained"), F.col("last_chars") - head - len(TURN_END)).otherwise(0).alias("loss_chars"),
        "closing",
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted example, as they were before formatting."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    bodies = F.slice(pieces, F.lit(2), F.size(pieces))
    return F.transform(
        bodies,
        lambda b: F.struct(
            F.url_decode(F.substring_index(b, "\n", 1)).alias("role"),
            unescape_controls(
                F.substr(b, F.instr(b, "\n") + F.lit(1), F.length(b) - F.instr(b, "\n") - F.lit(len(TURN_END)))
            ).alias("text"),
        ),
    )


def trained_text(examples: DataFrame) -> Column:
    """The text under the loss mask of each example, unescaped."""
    return unescape_controls(F.substr(examples["formatted"], examples["loss_start"] + F.lit(1), examples["loss_chars"]))


def conversation_digest(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Per ``conv_id``: ``n_turns`` and ``turns_sha256`` (role, line end, text,
    line end of each turn, from the closing example), ``loss_chars`` and
    ``loss_sha256`` of all text to train on, in order, and
    ``formatted_chars``, the length of all examples.
    """
    turns = F.when(F.col("closing"), read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = (
        examples.select(
            "conv_id",
            "example",
            F.length("formatted").alias("chars"),
            trained_text(examples).alias("reply"),
            turns.alias("turns"),
        )
        .withColumn("n_turns", F.when(F.col("turns").isNotNull(), F.size("turns")))
        .withColumn("turns_sha256", F.sha2(spoken, 256))
    )
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            replies.alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("replies").cast("long").alias("loss_chars"),
            F.sha2("replies", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
