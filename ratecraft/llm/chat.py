"""Chat transcripts from reply trees.

Messages form trees: each answers an earlier one, and several answers to the
same message are branches. Every path from a root to a leaf is a possible
conversation. Paths are found by repeated self-joins that double their reach:
after the k-th join a message knows its ancestor 2^k replies up, so a thread
of a thousand turns takes ten joins. The best-scored branches are then written
as training text, with the assistant's texts marked for the loss.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# What follows "<" or "[" in the strings that chat models read as control tokens.
_CONTROL_REST = r"(?=\\*(?:\|im_(?:start|end)\|>|/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    """A backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])" + _CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\" + _CONTROL_REST, "$1")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations (``conv_id, turn, role, text``), each answering the one before.

    Equal turn numbers are ordered by role and text. All scores are 1.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.withColumn("answers", parent).withColumn("score", F.lit(1.0))


def reply_paths(messages: DataFrame) -> DataFrame:
    """``conv_id, leaf, message, above``: for each leaf all messages of its path, ``above`` replies up.

    A message that answers an unknown one is a root. Messages in a circle of
    replies, and what answers them, have no root and are left out.
    """
    nodes = messages.select("conv_id", "message", "answers").distinct()
    known = nodes.select("conv_id", F.col("message").alias("answers"))
    step = saved(nodes.join(known, ["conv_id", "answers"], "left_semi"), "replies")
    answered = step.select("conv_id", F.col("answers").alias("message")).distinct()
    paths = nodes.select("conv_id", "message").join(answered, ["conv_id", "message"], "left_anti")
    levels, reach, left = [], 1, step.count()
    longest = left + 1
    while left and reach < longest:
        levels.append(step)
        upper = step.select("conv_id", F.col("message").alias("answers"), F.col("answers").alias("next"))
        step = saved(
            step.join(upper, ["conv_id", "answers"]).select("conv_id", "message", F.col("next").alias("answers")), "replies"
        )
        reach, left = 2 * reach, step.count()
    if left:  # still going up after more steps than there are messages
        paths = paths.join(step.select("conv_id", "message"), ["conv_id", "message"], "left_anti")
    paths = saved(paths.select("conv_id", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above")), "paths")
    for i, level in enumerate(levels):
        higher = paths.join(level, ["conv_id", "message"]).select(
            "conv_id", "leaf", F.col("answers").alias("message"), (F.col("above") + (1 << i)).alias("above")
        )
        paths = saved(paths.unionByName(higher), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``conv_id, leaf, score, formatted, loss_spans``: the best ``branches`` paths of each tree.

    ``messages`` has ``conv_id, message, answers, role, text, score``; ids are
    unique within a conversation. A path's score is the mean of its messages'
    (null counts as 0); ties go to the smaller leaf id. ``loss_spans`` are the
    offset and length, in UTF-8 bytes, of each assistant text in
    ``formatted``. A null text or role is empty; a line feed in a role becomes
    a space. Rows without ``conv_id`` are left out; other columns are ignored;
    an empty table gives an empty result.
    """
    known = messages.where("conv_id is not null and message is not null").select(
        "conv_id",
        "message",
        "answers",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        escape(F.translate(F.coalesce("role", F.lit("")), "\n", " ")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    paths = reply_paths(known)
    scored = paths.join(known.select("conv_id", "message", "score"), ["conv_id", "message"])
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("path_score"), "leaf"))
    best = (
        scored.groupBy("conv_id", "leaf")
        .agg(F.avg("score").alias("path_score"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= branches)
        .drop("rank")
    )
    head = F.concat(F.lit(TURN_START), "role", F.lit("\n"))
    turns = (
        paths.join(best, ["conv_id", "leaf"])
        .join(known.drop("score", "answers"), ["conv_id", "message"])
        .withColumn("turn", F.concat(head, "text", F.lit(TURN_END)))
    )
    so_far = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("above"))
    text_at = F.sum(F.octet_length("turn")).over(so_far) - F.octet_length("text") - len(TURN_END)
    span = F.when(F.col("role") == "assistant", F.struct(text_at.alias("start"), F.octet_length("text").alias("length")))
    in_order = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "span")))
    return (
        turns.withColumn("span", span)
        .groupBy("conv_id", "leaf", F.col("path_score").alias("score"))
        .agg(in_order.alias("turns"))
        .select(
            "conv_id",
            "leaf",
            "score",
            F.array_join("turns.turn", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``, unescaped."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    body = lambda t: F.substring(t, F.lit(len(TURN_START) + 1), F.length(t))
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(body(t), "\n", 1)).alias("role"),
            unescape(F.substring(body(t), F.instr(body(t), "\n") + 1, F.length(t))).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    data = formatted.cast("binary")
    texts = F.transform(
        loss_spans, lambda s: unescape(F.substring(data, s["start"].cast("int") + 1, s["length"]).cast("string"))
    )
    return F.array_join(texts, "")


def turn_digests(turns: DataFrame) -> DataFrame:
    """Formats linear conversations and reads them back, one digest row per conversation.

    ``n_turns``, ``turns_sha256`` over role, line feed, text, line feed of each
    turn; ``loss_chars`` and ``loss_sha256`` of the text under the loss mask;
    ``formatted_chars``.
    """
    read = format_conversations(reply_chains(turns)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
