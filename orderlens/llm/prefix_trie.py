"""Prefix tree of conversations: which opening turns they share, and what sharing saves.

Every distinct sequence of first turns is a node. The turns of a conversation
stand side by side in the columns of one row, so that a ROLLUP over these columns
meets all prefixes at once. Longer conversations continue in further rows, which
are grouped by the node that ends the row before.

Sums over a subtree need no walk through the tree: they are sums over the
conversations below a node. Taken in ascending order, each conversation adds the
nodes that no smaller one has met, from some depth on down to its end. A first
ROLLUP finds that depth, a second one adds up what each conversation adds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored

#: Turns in one row.
WIDTH = 8
#: Conversation ids are written out in chunks of 2**12 neighbouring numbers.
_CHUNK_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"

_NODES = """
SELECT block, prior, words_before, {turns}, {width} - bit_count(grouping_id()) AS filled,
  count(*) AS n_convs, min(conv_id) AS conv_id, max(reach) AS reach, sum(total_words) AS total_words,
  sum(added_words) AS added_words, sum(ended_nodes) AS n_leaves
FROM {{blocks}} GROUP BY block, prior, words_before, ROLLUP({turns})
"""


def _turn_ids(count: int) -> list[str]:
    return [f"t{k}.id" for k in range(count)]


def _key(prior: Column, ids: Column) -> Column:
    """The name of a node: the digest of the row before and of its turns in this row."""
    return F.md5(F.concat(prior, F.md5(ids)))


def _blocks(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """Up to `width` turns of a conversation in each row."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(F.col("turn").isNotNull(), "turn", role, text).alias("place"),
        F.struct(
            F.md5(F.concat_ws(":", F.length(role), role, text)).alias("id"),
            F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"),
        ).alias("turn_id"),
    )
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("place")
    rows = ids.select(
        "conv_id",
        (F.row_number().over(ordered) - 1).cast("bigint").alias("at"),
        *[F.lead("turn_id", k).over(ordered).alias(f"t{k}") for k in range(width)],
        F.lead("turn_id", width).over(ordered).isNotNull().alias("goes_on"),
        F.coalesce(F.sum("turn_id.words").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("words_before"),
        F.sum("turn_id.words").over(whole).alias("total_words"),
    ).filter(F.col("at") % width == 0)
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        silent = every.join(ids.select("conv_id").distinct(), "conv_id", "left_anti")
        rows = rows.unionByName(
            silent.selectExpr("conv_id", "0L AS at", "false AS goes_on", "0L AS words_before", "0L AS total_words"), True
        )
    texts = F.concat_ws("", *_turn_ids(width))
    earlier = F.collect_list(F.md5(texts)).over(whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    filled = sum(F.col(f"t{k}").isNotNull().cast("int") for k in range(width))
    return rows.select(
        "conv_id", "goes_on", "words_before", "total_words", *[f"t{k}" for k in range(width)],
        (F.col("at") / width).cast("bigint").alias("block"),
        (F.col("at") + filled + F.col("goes_on").cast("int")).alias("reach"),
        F.aggregate(earlier, F.lit(""), lambda prior, texts: F.md5(F.concat(prior, texts))).alias("prior"),
    )


def _nodes(blocks: DataFrame, width: int) -> DataFrame:
    """All nodes with their sums over conversations; the node without turns has an empty key."""
    turns = ", ".join(f"t{k}" for k in range(width))
    groups = blocks.sparkSession.sql(_NODES.format(turns=turns, width=width), blocks=blocks)
    ids = F.array_compact(F.array(*_turn_ids(width)))
    words = F.array_compact(F.array(*[f"t{k}.words" for k in range(width)]))
    own_words = F.coalesce(F.get(words, F.col("filled").cast("int") - 1), F.lit(0))
    before = F.aggregate(words, F.col("words_before"), lambda a, b: a + b) - own_words
    above = F.concat_ws("", F.slice(ids, 1, F.greatest(F.col("filled") - 1, F.lit(0))))
    real = groups.filter((F.size(ids) == F.col("filled")) & ((F.col("filled") > 0) | (F.col("block") == 0)))
    return real.select(
        F.when(F.col("filled") == 0, "").otherwise(_key(F.col("prior"), F.concat_ws("", ids))).alias("key"),
        F.when(F.col("filled") == 1, F.col("prior")).when(F.col("filled") > 1, _key(F.col("prior"), above)).alias("parent"),
        (F.col("block") * width + F.col("filled")).alias("depth"),
        before.alias("words_above"),
        "conv_id", "n_convs", "reach", "total_words", "added_words", "n_leaves",
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with equal keys."""
    names = ["key", "ends_sha256"]
    last, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key == last:
                digest.update(b",")
            else:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], names)


def _ends(blocks: DataFrame, width: int) -> DataFrame:
    """For each node at which conversations end, the digest of their ids."""
    ids = F.concat_ws("", *_turn_ids(width))
    ends = blocks.filter("NOT goes_on").select(F.when(ids == "", "").otherwise(_key(F.col("prior"), ids)).alias("key"), "conv_id")
    chunks = ends.groupBy("key", F.shiftright("conv_id", _CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = chunks.repartition("key").sortWithinPartitions("key", "chunk")
    return ordered.select("key", "ids").mapInArrow(_digests, "key string, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """The prefix tree of `turns` (conv_id, turn, role, text; other columns are ignored).

    Turns are ordered by turn, nulls first, then by role and text; null roles and
    texts are empty, repeated rows are turns of their own, and rows without a
    conv_id are left out. `conversations` (conv_id) may name conversations that
    have no turns. Returns one row per node: conv_id (the smallest one that
    starts with it), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children in its subtree), saved_tokens (the words that its subtree
    would repeat if nothing were shared) and ends_sha256, the digest of the ids
    of the conversations that end there. The node without turns has depth 0; an
    empty table has no nodes.
    """
    blocks = stored(_blocks(turns, conversations, width), "turn-blocks")
    unknown = blocks.withColumns({"added_words": F.lit(0), "ended_nodes": F.lit(0)})
    # What is new about each conversation begins at the highest node of which it is the smallest member.
    new = stored(
        _nodes(unknown, width).groupBy("conv_id").agg(
            F.min("words_above").alias("new_from"), F.max((F.col("reach") == F.col("depth")).cast("int")).alias("ended_nodes")
        ),
        "new-nodes",
    )
    added = blocks.join(new, "conv_id", "left").withColumns(
        {"added_words": F.coalesce(F.col("total_words") - F.col("new_from"), F.lit(0)), "ended_nodes": F.coalesce("ended_nodes", F.lit(0))}
    )
    nodes = stored(_nodes(added, width), "prefix-nodes")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    repeated = F.col("total_words") - F.col("n_convs") * F.col("words_above")
    once = F.col("added_words") + F.col("new_from") - F.col("words_above")
    return (
        nodes.join(new.drop("ended_nodes"), "conv_id")
        .join(parents, "parent", "left")
        .join(children, "key", "left")
        .join(_ends(blocks, width), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            (repeated - once).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
