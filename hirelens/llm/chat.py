"""Chat training examples: one per assistant turn, with all earlier turns as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Stands for a line break in a role, as the first line break ends the role.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, so that it can't hold a control string.

    A backslash is put between ``<`` and ``|``; where backslashes stand there
    already, one more is added, so that ``unescape`` gives every text back.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Expand every assistant turn into an example of its own.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns ``conv_id``, ``example`` (from 0), ``text``, ``loss_start``
    and ``loss_end``. ``text`` holds all turns up to the example's reply. Only the
    characters from ``loss_start`` up to ``loss_end`` (counted from 0, the reply's
    escaped text) are to be trained on. Turns after the last reply, or a
    conversation without replies, give a last example with nothing to train on.

    Turns are ordered by ``turn``; those with the same or no number by role and
    text. Repeated rows are repeated turns. Null roles and texts count as empty,
    and rows with a null ``conv_id`` form one conversation. A conversation is one
    training text, so it is put together as one value.
    """
    header = _turn_header(F.col("role"))
    body = escape(F.col("text"))
    pieces = (
        turns.select(
            "conv_id",
            F.struct(
                "turn",
                F.coalesce("role", F.lit("")).alias("role"),
                F.concat(header, body, F.lit(TURN_END)).alias("piece"),
                F.length(header).alias("header_length"),
            ).alias("turn"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    )
    is_last = F.col("position") == F.size("turns") - 1
    is_reply = F.col("this.role") == "assistant"
    examples = (
        pieces.select("conv_id", "turns", F.posexplode("turns").alias("position", "this"))
        .where(is_reply | is_last)
        .select(
            "conv_id",
            is_reply.alias("is_reply"),
            "this",
            "position",
            F.array_join(F.slice("turns.piece", F.lit(1), F.col("position") + 1), "").alias("text"),
            F.size(F.filter(F.slice("turns.role", F.lit(1), F.col("position")), lambda r: r == "assistant")).alias(
                "example"
            ),
        )
    )
    start = F.length("text") - F.length("this.piece") + F.col("this.header_length")
    end = F.length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("is_reply"), start).otherwise(F.length("text")).alias("loss_start"),
        F.when(F.col("is_reply"), end).otherwise(F.length("text")).alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    pieces = F.split(text, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        body = F.substring(piece, start, F.length(piece) - start + 1 - len(TURN_END))
        return F.struct(
            unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text")
        )

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def summarize_chats(examples: DataFrame) -> DataFrame:
    """Digests per conversation, read back from formatted examples.

    They show whether formatting lost or changed anything: ``n_turns`` and
    ``turns_sha256`` over all turns, ``loss_chars`` and ``loss_sha256`` over the
    text to train on, and ``formatted_chars`` over all examples.
    """
    loss = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("whole"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("example", loss.alias("loss")))), lambda e: e["loss"]),
                "",
            ).alias("loss"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select("conv_id", read_turns(F.col("whole")).alias("turns"), "loss", "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                256,
            ).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
