"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles. Each set gets the
minima of 192 hash functions. Six minima make a band; sets that agree in any of
the 32 bands are candidates. Two sets with a Jaccard similarity of 0.80 miss
each other with a probability of 6 in 100,000, at 0.85 below 3 in 10 million.

Of each minimum only the two lowest bits are kept for comparing candidates.
Their share of equal fields estimates the similarity, after correction for the
quarter of unequal minima that agree by chance. Pairs that may reach the
threshold are confirmed on the full sets.

Equal sets are one class from the start. Candidates are gathered by connected
components, large ones in blocks of bounded size, and a block returns a
spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.sources.intermediate import stored
from orderlens.llm.words import hash_words, mix, shingles, small_batches

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
#: Estimates have a standard deviation of up to 0.035 at 0.80; pairs five of them below the threshold are not looked at.
ESTIMATE_MARGIN = 0.175
#: Shingles that one comparing task holds; 8 bytes each.
BLOCK_SHINGLES = 1_000_000

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)
_FIELDS = np.uint64(0x5555555555555555)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one after the other, and where each text's begin (one more at the end).

    A text with fewer than five words has one shingle, the whole sequence; one without words has none.
    """
    words, firsts = hash_words(column)
    runs = shingles(words, SHINGLE_WORDS)
    sets = []
    for start, end in zip(firsts[:-1], firsts[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
        else:
            short = words[start:end]
            sets.append(shingles(short, len(short))[:1] + np.uint64(len(short)) if len(short) else short)
    sizes = np.array([0, *map(len, sets)], np.int64)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum(sizes)


def minima(members: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minimum of every hash function for every set; sets must not be empty."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), len(_FACTORS)), np.uint32)
    for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        out[:, k] = np.minimum.reduceat(short * factor + offset, starts)
    return out


def low_bits(values: np.ndarray) -> np.ndarray:
    """The two lowest bits of 192 minima in six 64-bit numbers a row."""
    fields = (values & np.uint32(3)).astype(np.uint64).reshape(len(values), -1, 32)
    return (fields << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def estimated_similarity(packed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the rows of `packed` with one other signature."""
    unequal = packed ^ other
    unequal = np.bitwise_count((unequal | unequal >> np.uint64(1)) & _FIELDS).sum(axis=1)
    return (1 - unequal / (BANDS * ROWS) - 0.25) / 0.75


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        members, starts = shingle_sets(batch.column("text"))
        sizes = np.diff(starts)
        filled = np.flatnonzero(sizes)
        sums = np.zeros((len(batch), 2), np.uint64)
        bands: list[np.ndarray | None] = [None] * len(batch)
        if len(filled):
            at = starts[:-1][filled]
            sums[filled, 0] = np.add.reduceat(members, at)
            sums[filled, 1] = np.add.reduceat(mix(members ^ np.uint64(0x5851F42D4C957F2D)), at)
            values = minima(members, at).astype(np.uint64).reshape(len(filled), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS)).copy()
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            for row, key in zip(filled, keys.view(np.int64)):
                bands[row] = key
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(sums[:, 0].view(np.int64) if len(batch) else [], pa.int64()),
                pa.array(np.ascontiguousarray(sums[:, 1]).view(np.int64), pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
        )


def _candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        members, starts = shingle_sets(batch.column("text"))
        packed = low_bits(minima(members, starts[:-1]))
        yield pa.RecordBatch.from_arrays(
            [
                *[batch.column(c) for c in ("doc_id", "component", "blocks", "block")],
                pa.array([members[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                pa.array([row.tobytes() for row in packed], pa.binary()),
            ],
            ["doc_id", "component", "blocks", "block", "members", "packed"],
        )


def _confirmed_links(similar_percent: int, rows: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links within one block, or between two."""
    ids = rows["doc_id"].to_numpy()
    blocks = rows["block"].to_numpy()
    across = bool((blocks != blocks[0]).any())
    packed = np.frombuffer(b"".join(rows["packed"]), np.uint64).reshape(len(rows), -1)
    sizes = np.array([len(m) // 8 for m in rows["members"]])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, codes = np.unique(np.frombuffer(b"".join(rows["members"]), np.uint64), return_inverse=True)
    tree = np.arange(len(rows))
    present = np.zeros(len(names), bool)
    links = []
    for a in range(len(rows) - 1):
        rest = slice(a + 1, None)
        wanted = (estimated_similarity(packed[rest], packed[a]) >= similar_percent / 100 - ESTIMATE_MARGIN) & (tree[rest] != tree[a])
        if across:
            wanted &= blocks[rest] != blocks[a]
        if not wanted.any():
            continue
        own = codes[starts[a] : starts[a + 1]]
        present[own] = True
        common = np.add.reduceat(present[codes[starts[a + 1] :]], starts[a + 1 : -1] - starts[a + 1], dtype=np.int64)
        present[own] = False
        union = sizes[a] + sizes[rest] - common
        for b in np.flatnonzero(wanted & (100 * common >= similar_percent * union)) + a + 1:
            if tree[b] != tree[a]:
                tree[tree == tree[b]] = tree[a]
                links.append((ids[a], ids[b]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, similar_percent: int = 80) -> DataFrame:
    """Group near-duplicate documents of `docs` (doc_id, text; other columns are ignored).

    Documents are linked when their sets have `similar_percent` of their union
    in common; below 80, more and more such pairs never become candidates.
    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (true for that smallest one). A null,
    empty or blank text has an empty set and is linked with nothing. Repeated
    rows of one document get equal results. Rows without a doc_id are left
    out. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    signed = stored(
        texts.mapInArrow(
            _signatures, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, bands array<bigint>"
        ),
        "signatures",
    )
    equal = ["n_shingles", "sum_a", "sum_b"]
    classes = signed.filter("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("twin"))
    members = signed.join(stored(classes, "equal-sets"), equal, "left")
    members = stored(members.select("doc_id", "n_shingles", F.coalesce("twin", "doc_id").alias("twin")), "members")

    singles = signed.join(members.filter("doc_id = twin").select("doc_id").distinct(), "doc_id", "left_semi")
    banded = stored(singles.select("doc_id", F.explode("bands").alias("band")), "bands")
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).filter("head < last")
    candidates = banded.join(stored(heads.drop("last"), "band-heads"), "band").filter("doc_id > head")
    groups = connected_components(candidates.select("doc_id", "head")).withColumnRenamed("node", "doc_id")

    groups = stored(groups.join(members, "doc_id").select("doc_id", "component", "n_shingles").distinct(), "candidates")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    places = groups.join(stored(blocks, "blocks"), "component").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    )
    sets = (
        texts.join(places.drop("n_shingles"), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "component", "blocks", "block", "text")
        .mapInArrow(
            _candidate_sets,
            "doc_id bigint, component bigint, blocks bigint, block bigint, members binary, packed binary",
        )
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    links = (
        sets.withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("component", "low", "high")
        .applyInPandas(partial(_confirmed_links, similar_percent), "a bigint, b bigint")
    )
    linked = connected_components(links).select(F.col("node").alias("twin"), F.col("component").alias("component_id"))
    out = members.join(linked, "twin", "left").withColumn("component_id", F.coalesce("component_id", "twin"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), similar_percent=85)
