"""Conversations for training, from trees of replies.

A reply tree branches where a message has several answers. Root-to-leaf paths
are found by joining the reply links with themselves: each round doubles the
distance they span, so a path of n messages takes log2(n) rounds. The best
branch of each tree becomes one conversation, written in a template that no
message can imitate, with the places of the assistant's words as loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored

START, END = "<|start|>", "<|end|>"
#: What follows "<" or "[" in control strings of common chat templates, this one's included.
_CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character; one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_CONTROL}))", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`, for every text."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_CONTROL}))", "$1")


def branch_messages(messages: DataFrame) -> DataFrame:
    """The messages of every root-to-leaf path: tree_id, leaf_id, message_id and steps (0 at the leaf)."""
    nodes = messages.select("tree_id", "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    links = nodes.filter("parent_id < message_id").join(known, ["tree_id", "parent_id"], "left_semi")
    links = stored(links.select("tree_id", F.col("message_id").alias("low"), F.col("parent_id").alias("high")), "replies")
    leaves = nodes.join(links.select("tree_id", F.col("high").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("bigint").alias("steps"))
    span = 1
    while not links.isEmpty():
        up = links.select("tree_id", F.col("low").alias("message_id"), "high")
        higher = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("high").alias("message_id"), (F.col("steps") + span).alias("steps")
        )
        paths = stored(paths.union(higher), "paths")
        onward = links.select("tree_id", F.col("low").alias("high"), F.col("high").alias("top"))
        links = stored(links.join(onward, ["tree_id", "high"]).select("tree_id", "low", F.col("top").alias("high")), "replies")
        span *= 2
    return paths


def format_turns(turns: Column) -> Column:
    """Turns (role, text) as `formatted` text and `loss`, the (start, length) of each assistant text in characters."""
    one_line = lambda role: F.regexp_replace(F.regexp_replace(role, r"\\", r"\\\\"), "\n", r"\\n")
    head = lambda t: F.concat(F.lit(START), escape(one_line(t.role)), F.lit("\n"))
    parts = F.transform(turns, lambda t: F.struct(head(t).alias("head"), escape(t.text).alias("body"), t.role.alias("role")))

    def add(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.head)
        span = F.array(F.struct(start.alias("start"), F.length(part.body).alias("length")))
        return F.struct(
            (start + F.length(part.body) + len(END) + 1).alias("at"),
            F.when(part.role == "assistant", F.concat(state.loss, span)).otherwise(state.loss).alias("loss"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    text = F.array_join(F.transform(parts, lambda p: F.concat(p.head, p.body, F.lit(END + "\n"))), "")
    return F.struct(text.alias("formatted"), F.aggregate(parts, first, add, lambda s: s.loss).alias("loss"))


def best_conversations(messages: DataFrame) -> DataFrame:
    """Format the best branch of every reply tree as one conversation.

    `messages` has tree_id, message_id, parent_id, role, text and score; other
    columns are ignored. A branch counts by the mean score of its messages, a
    null score as 0; of equal branches the one with the smallest leaf wins.
    Returns tree_id, n_turns, score, formatted and loss (see
    :func:`format_turns`). Null texts and roles are empty. A message whose
    parent is null, unknown or not older (by message_id) starts a tree of its
    own under the same tree_id; message ids are unique within one. Rows
    without a tree_id or message_id are left out; no messages give no rows.
    """
    messages = messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
    steps = branch_messages(messages)
    scores = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    branches = steps.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    best = branches.groupBy("tree_id").agg(F.max(F.struct("score", (-F.col("leaf_id")).alias("leaf"))).alias("best"))
    best = best.select("tree_id", (-F.col("best.leaf")).alias("leaf_id"), "best.score")
    texts = messages.select(
        "tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = steps.join(best, ["tree_id", "leaf_id"]).join(texts, ["tree_id", "message_id"])
    turn = F.struct((-F.col("steps")).alias("place"), "role", "text")
    turns = turns.groupBy("tree_id", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    out = turns.select("tree_id", F.size("turns").cast("bigint").alias("n_turns"), "score", format_turns(F.col("turns")).alias("f"))
    return out.select("tree_id", "n_turns", "score", "f.formatted", "f.loss")


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn in a formatted conversation."""
    parts = F.slice(F.split(formatted, r"<\|start\|>"), 2, 1 << 30)
    cut = lambda p: F.instr(p, "\n")
    role = lambda p: F.regexp_replace(F.regexp_replace(unescape(F.substring_index(p, "\n", 1)), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    text = lambda p: F.substring(p, cut(p) + 1, F.length(p) - cut(p) - len(END) - 1)
    return F.transform(parts, lambda p: F.struct(role(p).alias("role"), unescape(text(p)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: digests of all turns and of the text under the loss mask."""
    masked = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s.start + 1, s.length)))
    read = conversations.select(
        F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"), "formatted"
    )
    line = lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
