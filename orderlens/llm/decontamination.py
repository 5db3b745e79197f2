"""Documents that contain test items, verbatim or slightly edited.

A copy of an item with n words and at most e = n / 5 edited words still holds
some of the item's three-word runs, as an edit breaks at most three of them.
So 3 e + 1 runs of each item are enough to find every such copy, and the rarest
ones in the corpus are chosen: they point to few other places. Each place that
a rare run points to is aligned with the whole item by Smith-Waterman.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import hash_words, shingles, small_batches

SEED_WORDS = 3
#: A match has this share of the item's words in place, or more.
MIN_SIMILARITY = 0.8
#: Shorter items are ordinary phrases; only verbatim copies count.
VERBATIM_WORDS = 13
#: Characters of test items that are broadcast at a time; larger benchmarks take several passes.
BLOCK_CHARS = 16_000_000
_ALIGNED_AT_ONCE = 4096


@dataclass
class SeedIndex:
    """Test items as word hashes, and sorted seeds with the item and place of each."""

    items: list[np.ndarray]
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, texts: list[str]) -> SeedIndex:
        words, firsts = hash_words(pa.array(texts, pa.string()))
        items = [words[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        runs = [shingles(item, SEED_WORDS) for item in items]
        owner = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        place = np.concatenate([*map(np.arange, map(len, runs)), np.zeros(0, np.int64)]).astype(np.int64)
        seeds = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        return cls(items, seeds[order], owner[order], place[order])

    def rarest(self, seen: dict[int, int]) -> SeedIndex:
        """Keep of each item the seeds that occur least often, enough to find every copy with few enough edits."""
        counts = np.array([seen.get(int(s), 0) for s in self.seeds.view(np.int64)], np.int64)
        order = np.lexsort((self.place, counts, self.owner))
        sizes = np.bincount(self.owner, minlength=len(self.items))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        edits = np.array([allowed_edits(len(item)) for item in self.items], np.int64)
        kept = np.sort(order[rank <= 3 * edits[self.owner[order]]])
        return SeedIndex(self.items, self.seeds[kept], self.owner[kept], self.place[kept])

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `words` with a seed, and the seed's first number in the sorted seeds."""
        runs = shingles(words, SEED_WORDS)
        if not len(self.seeds) or not len(runs):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.searchsorted(self.seeds, runs)
        found = np.flatnonzero(self.seeds[np.minimum(at, len(self.seeds) - 1)] == runs)
        return found, at[found]


def allowed_edits(words: int) -> int:
    return 0 if words < VERBATIM_WORDS else int(words * (1 - MIN_SIMILARITY) + 1e-9)


def alignment_scores(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item with its window: 1 for an equal word, -1 for an unequal, missing or extra one."""
    rows, width = max(map(len, items)), max(map(len, windows))
    a = np.zeros((rows, len(items)), np.uint64)
    b = np.ones((len(items), width), np.uint64)
    for k, (item, window) in enumerate(zip(items, windows)):
        a[: len(item), k] = item
        b[k, : len(window)] = window
    steps = np.arange(width, dtype=np.int32)
    score = np.zeros((len(items), width + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for row in a:
        fresh = score[:, :-1] + np.where(b == row[:, None], 1, -1)
        np.maximum(fresh, score[:, 1:] - 1, out=fresh)
        np.maximum(fresh, 0, out=fresh)
        # An extra word in the window costs 1: the best of all earlier columns, less their distance.
        score[:, 1:] = np.maximum.accumulate(fresh + steps, axis=1) - steps
        np.maximum(best, score.max(axis=1), out=best)
    return best


def _count_seeds(index: SeedIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(index.seeds) + 1, np.int64)
    for batch in small_batches(batches):
        words, _ = hash_words(batch.column("text"))
        counts += np.bincount(index.hits(words)[1], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(index.seeds.view(np.int64)[seen]), pa.array(counts[seen])], ["seed", "n"])


def _match(index: SeedIndex, ids: list[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    copies = np.searchsorted(index.seeds, index.seeds, "right") - np.searchsorted(index.seeds, index.seeds)
    for batch in small_batches(batches):
        words, firsts = hash_words(batch.column("text"))
        found, seed = index.hits(words)
        # A seed can stand in several items: one candidate for each.
        times = copies[seed]
        found = np.repeat(found, times)
        seed = np.repeat(seed, times) + np.arange(len(found)) - np.repeat(np.cumsum(times) - times, times)
        doc = np.searchsorted(firsts, found, "right") - 1
        places = np.stack([doc, index.owner[seed], found - index.place[seed]], axis=1)
        places = np.unique(places[found + SEED_WORDS <= firsts[doc + 1]], axis=0)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for start in range(0, len(places), _ALIGNED_AT_ONCE):
            part = places[start : start + _ALIGNED_AT_ONCE]
            items = [index.items[k] for k in part[:, 1]]
            spare = [allowed_edits(len(item)) for item in items]
            windows = [
                words[max(at - e, firsts[d]) : min(at + len(item) + e, firsts[d + 1])]
                for (d, _, at), item, e in zip(part, items, spare)
            ]
            for (d, k, at), score in zip(part.tolist(), alignment_scores(items, windows).tolist()):
                best[d, k] = max(best.get((d, k), (-1, 0)), (score, -max(at - int(firsts[d]), 0)))
        rows = []
        for (d, k), (score, at) in best.items():
            size = len(index.items[k])
            similarity = (1 + score / size) / 2
            if similarity >= MIN_SIMILARITY and (size >= VERBATIM_WORDS or score == size):
                rows.append((batch.column("doc_id")[d].as_py(), ids[k], size, score, similarity, -at))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)],
            ["doc_id", "item_id", "item_words", "score", "similarity", "word_no"],
        )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find test items of `benchmark` (item_id, text) in the texts of `docs` (doc_id, text).

    One row per document and item found: doc_id, item_id, item_words, score,
    similarity (the share of the item's words in place) and word_no, where the
    copy starts in the document. Items with equal texts are one, under the
    smallest item_id. Items with fewer than three words and null or empty texts
    match nothing. Repeated documents are reported as often as they occur.
    Other columns are ignored; an empty table on either side gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.filter("text IS NOT NULL AND item_id IS NOT NULL")
    items = items.groupBy(F.col("text").cast("string").alias("text")).agg(F.min("item_id").cast("bigint").alias("item_id"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        index = SeedIndex.build([row.text for row in own])
        counts = texts.select("text").mapInArrow(partial(_count_seeds, index), "seed bigint, n bigint")
        seen = {row.seed: row.n for row in counts.groupBy("seed").agg(F.sum("n").alias("n")).collect()}
        match = partial(_match, index.rarest(seen), [row.item_id for row in own])
        found.append(
            texts.mapInArrow(
                match,
                "doc_id bigint, item_id bigint, item_words bigint, score bigint, similarity double, word_no bigint",
            )
        )
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return contaminated_documents(read("documents"), read("benchmark"))
