"""Packing of documents into training sequences by vector best-fit.

A sequence has room for tokens, for documents and for attention cost (the sum
of squared lengths, as each document attends to itself). Documents are placed
in falling order of length, each into the open sequence that it leaves with
the smallest residual under every constraint.

Every task packs what it reads, in groups of bounded size, so ids are never
shuffled; a group wastes at most a few sequences' worth of room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tokens import encoder
from orderlens.llm.words import small_batches

#: Tokens that a task holds while it packs them; 4 bytes each.
GROUP_TOKENS = 8_000_000


@dataclass(frozen=True)
class Room:
    """What one sequence can take."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], np.float64)


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (numbered from 0) and the offset of each piece; no piece may exceed the room."""
    order = np.argsort(-lengths, kind="stable")
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1) / room.limits()
    least = needs.min(axis=0) if len(needs) else 0
    left = np.empty((1024, 3))
    names = np.empty(1024, np.int64)
    used = np.zeros(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count = filled = 0
    for k in order:
        rest = left[:count] - needs[k]
        norm = np.where((rest > -1e-9).all(axis=1), (rest * rest).sum(axis=1), np.inf)
        at = int(norm.argmin()) if count else 0
        if not count or norm[at] == np.inf:
            if count == len(left):
                left, names = np.concatenate([left, left]), np.concatenate([names, names])
            at, count = count, count + 1
            left[at], names[at] = 1, filled
            filled += 1
        sequence[k], offset[k] = names[at], used[names[at]]
        used[names[at]] += lengths[k]
        left[at] -= needs[k]
        if (left[at] < least - 1e-9).any():  # nothing fits any more: the last open one takes its place
            count -= 1
            left[at], names[at] = left[count], names[count]
    return sequence, offset


_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


def _pack(tokenizer: str, end_id: int, room: Room, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
    largest = min(room.tokens, int(room.attention**0.5))
    number = TaskContext.get().partitionId() << 32

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        nonlocal number
        doc, piece, start, ids = zip(*rows)
        lengths = np.array([len(x) // 4 for x in ids])
        sequence, offset = best_fit(lengths, room)
        out = [doc, np.array(piece, np.int32), np.array(start, np.int64), lengths, ids, sequence + number, offset]
        number += int(sequence.max()) + 1
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out, kinds)], names)

    rows, held = [], 0
    for batch in small_batches(batches):
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encode(text.as_py() or "") + end
            size = len(ids) // 4
            first = size % largest or largest
            cuts = [0, *range(first, size + 1, largest)]
            rows += [(doc, k, a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            held += size
            if held >= GROUP_TOKENS:
                yield packed(rows)
                rows, held = [], 0
    if rows:
        yield packed(rows)


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int = 2, room: Room = Room()) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text; other columns are ignored) into training sequences.

    Each text is encoded whole and followed by `end_id`. Only documents that
    exceed a sequence are cut, into full pieces after a first one that may be
    shorter. Returns one row per piece: doc_id, piece (from 0), start (the
    document's ids before it), length, ids (little-endian unsigned 32-bit),
    sequence_id and offset, the place in the sequence. Null and empty texts
    have the end id alone; repeated rows are packed as often as they occur; an
    empty table gives no rows. `tokenizer` is a file of the tokenizers library
    that every machine can read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_pack, tokenizer, end_id, room), _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in sequences of 1024 tokens, with a checksum for the ids of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
