"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes. Where they cut at the same byte, a group of
tokens ends; two tokens are linked where their bytes overlap. How often a pair of
ids is linked in the whole corpus says which token of one vocabulary stands for
which of the other.

The pairs are counted outside memory. Every task sorts its (pair, document)
records and writes them as compressed runs, one for each radix of the second
side's ids. A heap then merges the counts of a bounded number of runs at a time,
until one run for each radix is left. That run is ordered by the second side's
ids, so each id's highest count is known once its pairs have passed. Last, the
records are read again and give each document what its pairs add up to. No step
gathers all records of a pair, however frequent it is.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tokens import byte_level_encoding
from orderlens.llm.words import small_batches
from orderlens.sources.intermediate import stored

#: Links that a task holds before it writes them as runs; 8 bytes each.
RUN_LINKS = 4_000_000
#: Runs that one task merges at a time.
FAN_IN = 64
#: Pairs that a run offers to the merge at a time.
BLOCK_PAIRS = 4096
_RADIX_BITS, _SECOND_BITS, _FIRST_BITS, _PLACE_BITS = 4, 17, 18, 24


class _Sides:
    """Both tokenizers with the bytes of every id and its text in a list of groups."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.first, first = byte_level_encoding(byte_file)
        self.second = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        second = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.bytes = [first, second]
        self.sizes = [np.array([len(x) for x in side]) for side in self.bytes]
        # An id is followed by a comma, or by the mark that ends its side of a group.
        self.names = [f"{k}{end}".encode() for side, ends in ((first, ",|"), (second, ",;")) for k in range(len(side)) for end in ends]
        self.second_names = 2 * len(first)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both sides, or none if either side's bytes are not those of the text."""
        if not text:
            return [], []
        found = self.first.encode_ordinary(f" {text}"), self.second.encode(text)
        whole = f" {text}".encode()
        if all(b"".join(map(table.__getitem__, ids)) == whole for table, ids in zip(self.bytes, found)):
            return found
        return [], []


@lru_cache(maxsize=1)
def _sides(byte_file: str, piece_file: str) -> _Sides:
    return _Sides(byte_file, piece_file)


def _align(sides: _Sides, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list], np.ndarray, np.ndarray]:
    """What is known of each text, and the text number and pair of every link."""
    found = [sides.encode(text) for text in texts]
    ids = [np.fromiter((k for pair in found for k in pair[side]), np.int64) for side in (0, 1)]
    counts = [np.array([len(pair[side]) for pair in found]) for side in (0, 1)]
    ends = [np.cumsum(sides.sizes[side][ids[side]]) for side in (0, 1)]
    cuts = np.zeros((2, int(ends[0][-1]) + 1 if len(ids[0]) else 1), bool)
    cuts[0, ends[0]] = cuts[1, ends[1]] = True
    # Between two neighbouring cuts of either side lies the overlap of exactly one token of each.
    link_ends, group_ends = np.flatnonzero(cuts[0] | cuts[1]), np.flatnonzero(cuts[0] & cuts[1])
    at = [np.searchsorted(ends[side], link_ends) for side in (0, 1)]
    text_ends = np.concatenate([[0], ends[0]])[np.cumsum(counts[0])]
    per_text = lambda places: np.diff(np.searchsorted(places, text_ends, "right"), prepend=0)
    known = {"n_a": counts[0], "n_b": counts[1], "n_groups": per_text(group_ends), "n_links": per_text(link_ends)}

    group = [np.searchsorted(group_ends, ends[side]) for side in (0, 1)]
    sizes = [np.bincount(group[side], minlength=len(group_ends)) for side in (0, 1)]
    order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    last = [np.isin(ends[side], group_ends, assume_unique=True).astype(np.int64) for side in (0, 1)]
    order[np.arange(len(ids[0])) + (np.cumsum(sizes[1]) - sizes[1])[group[0]]] = 2 * ids[0] + last[0]
    order[np.arange(len(ids[1])) + np.cumsum(sizes[0])[group[1]]] = sides.second_names + 2 * ids[1] + last[1]
    names, stops = list(map(sides.names.__getitem__, order.tolist())), np.cumsum(counts[0] + counts[1]).tolist()
    known["groups"] = [b"".join(names[a:b])[:-1] for a, b in zip([0, *stops], stops)]
    pairs = ids[1][at[1]] << _FIRST_BITS | ids[0][at[0]]
    return known, np.repeat(np.arange(len(texts)), known["n_links"]), pairs


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


_TEXT_COLUMNS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, groups string"
_RUN_COLUMNS = "radix int, pairs binary, totals binary, documents binary, places binary, times binary"
_FOUND = f"row bigint, {_TEXT_COLUMNS}, {_RUN_COLUMNS}"
_KINDS = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _table(schema: str, **values: list | np.ndarray) -> pa.RecordBatch:
    """A batch with all columns of a schema; those not given are null."""
    fields = [field.split() for field in schema.split(", ")]
    count = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(values[n], _KINDS[k]) if n in values else pa.nulls(count, _KINDS[k]) for n, k in fields], [n for n, _ in fields]
    )


def _runs(first_row: int, codes: np.ndarray) -> pa.RecordBatch:
    """Sorted, compressed runs of (pair, text) records, one for each radix."""
    codes.sort()
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    records, times = codes[starts], np.diff(starts, append=len(codes))
    rows = {name: [] for name in ("row", *(field.split()[0] for field in _RUN_COLUMNS.split(", ")))}
    bounds = np.searchsorted(records, np.arange(1 << _RADIX_BITS) << _SECOND_BITS + _FIRST_BITS + _PLACE_BITS)
    for radix, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(records)])):
        if a == b:
            continue
        pairs = records[a:b] >> _PLACE_BITS & (1 << _SECOND_BITS + _FIRST_BITS) - 1
        heads = np.flatnonzero(np.diff(pairs, prepend=-1))
        parts = [
            pairs[heads], np.add.reduceat(times[a:b], heads), np.diff(heads, append=b - a).astype("<u4"),
            (records[a:b] & (1 << _PLACE_BITS) - 1).astype("<u4"), times[a:b].astype("<u4"),
        ]
        for name, value in zip(rows, [first_row, radix, *map(_packed, parts)]):
            rows[name].append(value)
    return _table(_FOUND, **rows)


def _find(byte_file: str, piece_file: str, keep_groups: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sides = _sides(byte_file, piece_file)
    row = first_row = TaskContext.get().partitionId() << 40
    codes, held = [], 0
    for batch in small_batches(batches, 2 << 20):
        if held and (held >= RUN_LINKS or row + len(batch) - first_row >= 1 << _PLACE_BITS):
            yield _runs(first_row, np.concatenate(codes))
            codes, held = [], 0
        if not held:
            first_row = row
        known, places, pairs = _align(sides, batch.column("text").to_pylist())
        radix = pairs >> _FIRST_BITS & (1 << _RADIX_BITS) - 1
        codes.append((radix << _SECOND_BITS + _FIRST_BITS | pairs) << _PLACE_BITS | places + (row - first_row))
        held += len(pairs)
        groups = known.pop("groups")
        known["groups_sha256"] = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
        if keep_groups:
            known["groups"] = [g.decode() for g in groups]
        yield _table(_FOUND, row=np.arange(row, row + len(batch)), doc_id=batch.column("doc_id"), **known)
        row += len(batch)
    if held:
        yield _runs(first_row, np.concatenate(codes))


def merge_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up runs of (ascending pairs, counts).

    A heap names the run whose current block ends first. Up to that pair, every
    run's block is summed, so only one block of each run is open at a time.
    """
    at = [0] * len(runs)
    heap = [(int(pairs[:BLOCK_PAIRS][-1]), k, BLOCK_PAIRS) for k, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    merged = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while heap:
        last, k, end = heap[0]
        parts = []
        for j, (pairs, totals) in enumerate(runs):
            stop = at[j] + int(np.searchsorted(pairs[at[j] : at[j] + BLOCK_PAIRS], last, "right"))
            parts.append((pairs[at[j] : stop], totals[at[j] : stop]))
            at[j] = stop
        pairs, counts = (np.concatenate(side) for side in zip(*parts))
        if len(pairs):
            order = np.argsort(pairs, kind="stable")
            heads = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            merged.append((pairs[order][heads], np.add.reduceat(counts[order], heads)))
        rest = runs[k][0][end : end + BLOCK_PAIRS]
        if len(rest):
            heapq.heapreplace(heap, (int(rest[-1]), k, end + BLOCK_PAIRS))
        else:
            heapq.heappop(heap)
    return tuple(np.concatenate(side) for side in zip(*merged))


_COUNTS = "radix int, run bigint, pairs binary, totals binary"


def _merge(key: tuple, runs: pa.Table) -> pa.Table:
    sides = (runs.column(name).to_pylist() for name in ("pairs", "totals"))
    merged = merge_counts([tuple(map(_unpacked, run)) for run in zip(*sides)])
    columns = [[x] for x in (*(part.as_py() for part in key), *map(_packed, merged))]
    return pa.Table.from_batches([_table(_COUNTS, **dict(zip(("radix", "run", "pairs", "totals"), columns)))])


def _highest(pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each pair, whether its count is the highest of its second side's id."""
    if not len(pairs):
        return np.zeros(0, bool)
    heads = np.flatnonzero(np.diff(pairs >> _FIRST_BITS, prepend=-1))
    return totals == np.repeat(np.maximum.reduceat(totals, heads), np.diff(heads, append=len(pairs)))


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs of each run's texts add up to."""
    for batch in batches:
        for k in range(len(batch)):
            run = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
            all_pairs, totals = (_unpacked(run[name]) for name in ("all_pairs", "all_totals"))
            at = np.searchsorted(all_pairs, _unpacked(run["pairs"]))
            at = np.repeat(at, _unpacked(run["documents"], "<u4"))
            places, times = (_unpacked(run[name], "<u4") for name in ("places", "times"))
            best, total = np.zeros((2, int(places.max()) + 1), np.int64)
            np.add.at(best, places, times * _highest(all_pairs, totals)[at])
            np.add.at(total, places, times * totals[at])
            met = np.flatnonzero(total)
            yield _table("row bigint, n_best bigint, count_sum bigint", row=met + run["row"], n_best=best[met], count_sum=total[met])


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            pairs, totals = (_unpacked(row[name]) for name in ("pairs", "totals"))
            first, best = pairs & (1 << _FIRST_BITS) - 1, _highest(pairs, totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs >> _FIRST_BITS), pa.array(first), pa.array(totals), pa.array(best)], ["b_id", "a_id", "n_links", "is_best"]
            )


class TokenAlignment:
    """The aligned tokens of `docs` (doc_id, text; other columns are ignored).

    `byte_file` is a byte-level BPE file of the tokenizers library (side A, which
    gets a space before the text), `piece_file` a sentencepiece model (side B,
    which adds that space itself); every machine must be able to read both. Null
    and empty texts have no tokens, nor have texts that either side does not give
    back byte by byte; their counts are 0. Repeated rows count as often as they
    occur, and an empty table gives empty results.
    """

    def __init__(self, docs: DataFrame, byte_file: str, piece_file: str, keep_groups: bool = False):
        texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        self.found = stored(texts.mapInArrow(partial(_find, byte_file, piece_file, keep_groups), _FOUND), "token-links")
        self.runs = self.found.filter("radix IS NOT NULL")
        self.counts = self._counted()

    def _counted(self) -> DataFrame:
        """One run of pair counts for each radix."""
        counts = self.runs.select("radix", F.col("row").alias("run"), "pairs", "totals")
        left = counts.groupBy("radix").count().agg(F.max("count")).first()[0] or 0
        while left > 1:
            left = -(-left // FAN_IN)
            counts = counts.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(left)))
            counts = stored(counts.groupBy("radix", "run").applyInArrow(_merge, _COUNTS), "pair-counts")
        return counts

    def pairs(self) -> DataFrame:
        """How often each pair of ids is linked: b_id, a_id, n_links and is_best, true for the highest count of a b_id."""
        return self.counts.mapInArrow(_pair_rows, "b_id bigint, a_id bigint, n_links bigint, is_best boolean")

    def documents(self) -> DataFrame:
        """One row per text: doc_id, n_a and n_b (its tokens), n_groups, n_links, n_best, count_sum, groups_sha256 and groups.

        n_best counts the links whose pair is the most frequent one of its B id,
        count_sum adds up the pair counts of all links. groups lists the ids of
        each group as `a1,a2|b1;a3|b2,b3` where `keep_groups` is set.
        """
        every = self.counts.select("radix", *[F.col(c).alias(f"all_{c}") for c in ("pairs", "totals")])
        run = self.runs.select("row", "radix", "pairs", "documents", "places", "times")
        scores = run.join(every, "radix").drop("radix").mapInArrow(_score, "row bigint, n_best bigint, count_sum bigint")
        scores = scores.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        texts = self.found.filter("radix IS NULL").join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])
        return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table cut by a byte-level and a piece tokenizer, with how well each text's links agree with the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return TokenAlignment(spark.read.parquet(f"{data_dir}/documents.parquet"), *files).documents().drop("groups")
