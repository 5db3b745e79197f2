"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over all texts would bring equal strings together, but it has no
bounded part that one machine could build alone. Here each string of 200 bytes
is filed under one of its 50-byte grams, the one with the smallest hash. Equal
strings have it at the same place, so they meet in one part. There the 64-bit
hashes of all strings are sorted, which puts equal ones side by side in text
order and gives each its nearest earlier equal.

Only grams that occur twice count, and their surroundings are merged by hashes
first: a passage in a third of all documents is one row. Bytes are read only for
grams with several different surroundings. Where these are many, they do not
meet in one part; the hashes of their strings are grouped over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.intermediate import Steps
from orderlens.llm.words import BYTE_VALUES, mix, powers, small_batches, utf8

LENGTH = 200
GRAM = 50
#: Further bytes that a string around a gram can have on either side.
AROUND = LENGTH - GRAM
#: Surroundings that one task compares at a time on average.
PART_ROWS = 5_000
#: Different surroundings of one gram that may meet in one task.
GRAM_ROWS = 1_000
_BASE, _WRAP = 0xD1342543DE82EF95, 1 << 64


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any run of bytes follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` bytes."""
    count = max(len(sums) - size, 0)
    return mix((sums[size:] - sums[:count]) * powers(pow(_BASE, -1, _WRAP), len(sums))[:count])


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every `size` neighbours."""
    span, out = 1, values
    while span * 2 <= size:
        out = best(out[:-span], out[span:])
        span *= 2
    count = len(values) - size + 1
    return best(out[:count], out[size - span : size - span + count])


def _thinned(at: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Which anchors to keep where one repeats at short distances, as in a long run of one character.

    Neighbours with equal surroundings cover each other's. The first and the
    last stay, and enough between them to leave no gap.
    """
    again = at[1:] - at[:-1] <= GRAM
    for values in same:
        again &= values[1:] == values[:-1]
    first, last = np.append(True, ~again), np.append(~again, True)
    head = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
    step = (at - head) // GRAM
    return np.flatnonzero(first | last | np.append(True, step[1:] != step[:-1]))


_ANCHOR = "doc_id bigint, place bigint, left int, size int, gram bigint, around bigint"


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams that some string of a text is filed under, each with a hash of its surroundings."""
    window = AROUND + 1
    for batch in small_batches(batches, 2 << 20):
        data, texts = utf8(batch.column("text"))
        sums = _sums(data)
        grams = _hashes(sums, GRAM)
        if len(grams) < window:
            continue
        doc = np.repeat(np.arange(len(batch)), np.diff(texts))[: len(grams)]
        inside = np.arange(len(grams)) + GRAM <= texts[doc + 1]
        grams = np.where(inside, grams, np.uint64(_WRAP - 1))
        edge = np.zeros(window - 1, np.uint64)
        least = np.concatenate([edge, _sliding(grams, window, np.minimum), edge])
        at = np.flatnonzero((grams == _sliding(least, window, np.maximum)) & inside)
        if not len(at):
            continue
        doc, gram = doc[at], grams[at]
        left = np.minimum(at - texts[doc], AROUND)
        end = np.minimum(at + LENGTH, texts[doc + 1])
        around = mix((sums[end] - sums[at - left]) * powers(pow(_BASE, -1, _WRAP), len(sums))[at - left])
        around = mix(around + (left * LENGTH * 2 + end - at).astype(np.uint64))
        keep = _thinned(at, doc, gram, around)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        columns = [ids[doc], at - texts[doc], left.astype(np.int32), (left + end - at).astype(np.int32), gram.view(np.int64), around.view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["doc_id", "place", "left", "size", "gram", "around"])


_COPY = "gram bigint, around bigint, doc_id bigint, place bigint, copies bigint"


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the marks of each text."""
    for batch in small_batches(batches):
        data, texts = utf8(batch.column("text"))
        marks = batch.column("marks")
        rows = marks.flatten()
        doc = np.repeat(np.arange(len(batch)), pc.list_value_length(marks).to_numpy(zero_copy_only=False))
        field = lambda name: rows.field(name).to_numpy()
        start = texts[doc] + field("place") - field("left")
        data = data.tobytes()
        found = [data[a:b] for a, b in zip(start.tolist(), (start + field("size")).tolist())]
        ids = batch.column("doc_id").to_numpy()[doc]
        columns = {
            "gram": rows.field("gram"), "around": rows.field("around"), "doc_id": pa.array(ids), "place": rows.field("place"),
            "copies": rows.field("copies"), "left": rows.field("left"), "kinds": rows.field("kinds"), "bytes": pa.array(found, pa.binary()),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _strings(gram: np.ndarray, left: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all strings in some surroundings, the row of each and its place there."""
    sizes = np.array([max(len(a) - LENGTH + 1, 0) for a in around], np.int64)
    offsets = np.cumsum([0, *map(len, around)])[:-1]
    owner = np.repeat(np.arange(len(around)), sizes)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    strings = _hashes(_sums(np.frombuffer(b"".join(around), np.uint8)), LENGTH)[offsets[owner] + start]
    # Equal strings have their gram at the same place.
    strings ^= mix(gram.view(np.uint64)[owner] + (left[owner] - start).astype(np.uint64))
    return strings, owner, start


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, GRAM_ROWS) for k in range(0, len(batch), GRAM_ROWS)):
            gram, left, doc, place = (part.column(c).to_numpy() for c in ("gram", "left", "doc_id", "place"))
            strings, owner, start = _strings(gram, left, part.column("bytes").to_pylist())
            columns = [strings.view(np.int64), doc[owner], place[owner], start]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["string", "doc_id", "place", "start"])


def _spread_repeats(keep_first: bool, around: DataFrame, steps: Steps) -> DataFrame:
    """What `_repeats` returns, without bringing the surroundings of a gram together."""
    strings = around.select("gram", "left", "doc_id", "place", "bytes").mapInArrow(
        _string_rows, "string bigint, doc_id bigint, place bigint, start bigint"
    )
    copy = F.struct("doc_id", "place")
    firsts = strings.groupBy("string").agg(F.min(copy).alias("one"), F.count("*").alias("n")).filter("n > 1")
    gone = strings.join(steps.store(firsts.select("string", "one"), "repeated-strings"), "string")
    gone = gone.filter(copy != F.col("one")) if keep_first else gone
    spans = gone.groupBy("doc_id", "place").agg(F.min("start").alias("begin"), (F.max("start") + LENGTH).alias("end"))
    rows = around.select("gram", "around", "doc_id", "place", "copies").join(spans, ["doc_id", "place"], "left")
    return rows.select("gram", "around", "doc_id", "place", "copies", F.coalesce("begin", F.lit(0)).alias("begin"), F.coalesce("end", F.lit(0)).alias("end"))


def _repeats(keep_first: bool, rows: pd.DataFrame) -> pd.DataFrame:
    """For distinct surroundings: the part that strings found elsewhere cover, or found earlier with `keep_first`.

    All strings of a row hold its gram, so what they cover has no gaps.
    """
    rows = rows.sort_values(["doc_id", "place"], kind="stable")
    strings, owner, start = _strings(rows["gram"].to_numpy(), rows["left"].to_numpy(), rows["bytes"].tolist())
    order = np.argsort(strings, kind="stable")
    equal = strings[order][1:] == strings[order][:-1]
    gone = np.zeros(len(owner), bool)
    gone[order[1:][equal]] = True
    if not keep_first:
        gone[order[:-1][equal]] = True
    hits = np.flatnonzero(gone)
    firsts = np.flatnonzero(np.diff(owner[hits], prepend=-1))
    lasts = np.append(firsts[1:], len(hits))[: len(firsts)] - 1
    begin, end = np.zeros((2, len(rows)), np.int64)
    begin[owner[hits[firsts]]] = start[hits[firsts]]
    end[owner[hits[firsts]]] = start[hits[lasts]] + LENGTH
    return rows[["gram", "around", "doc_id", "place", "copies"]].assign(begin=begin, end=end)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their spans."""
    for batch in small_batches(batches):
        data, texts = utf8(batch.column("text"))
        spans = batch.column("spans")
        rows = spans.flatten()
        start = np.repeat(texts[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, start + rows.field("begin").to_numpy(), 1)
        np.add.at(change, start + rows.field("end").to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        heads = texts[:-1][np.diff(texts) > 0]
        opens[heads] = gone[heads]
        removed, runs = (np.diff(np.append(0, np.cumsum(marks))[texts]) for marks in (gone, opens))
        ends = np.append(0, np.cumsum(np.diff(texts) - removed)).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(texts)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), kept],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
        )


def remove_repeated_strings(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """Remove the bytes of strings of 200 bytes that occur more than once.

    `docs` has doc_id (unique) and text; other columns are ignored. With
    `keep_first`, a string stays where it occurs first, by doc_id and place;
    otherwise every copy goes. Strings do not cross documents, may overlap, and
    are judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (runs
    removed) and kept_bytes, the rest, which a cut may leave with parts of a
    character. Null texts are empty; an empty table gives no rows.
    """
    steps = Steps(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    anchors = steps.store(texts.mapInArrow(_anchors, _ANCHOR), "grams")
    common = anchors.groupBy("gram").count().filter("count > 1").select("gram")
    anchors = steps.store(anchors.join(common, "gram"), "repeated-grams")
    steps.remove("grams")

    key = ["gram", "around"]
    merged = anchors.groupBy(*key).agg(F.min(F.struct("doc_id", "place", "left", "size")).alias("one"), F.count("*").alias("copies"))
    merged = steps.store(merged.select(*key, "one.*", "copies"), "distinct-surroundings")
    merged = merged.join(merged.groupBy("gram").agg(F.count("*").alias("kinds")), "gram")
    nothing = F.lit(0).cast("bigint")
    alone = merged.filter("kinds = 1 AND copies > 1").select(*key, "doc_id", "place", "copies", nothing.alias("begin"), nothing.alias("end"))
    marks = merged.filter("kinds > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "left", "size", *key, "copies", "kinds")).alias("marks")
    )
    around = steps.store(texts.join(marks, "doc_id").mapInArrow(_surroundings, f"{_COPY}, left int, kinds bigint, bytes binary"), "surroundings")
    part = F.pmod(F.col("gram"), F.lit(around.count() // PART_ROWS + 1))
    repeats = around.filter(F.col("kinds") <= GRAM_ROWS).groupBy(part.alias("part")).applyInPandas(
        partial(_repeats, keep_first), f"{_COPY}, begin bigint, end bigint"
    )
    repeats = repeats.union(_spread_repeats(keep_first, around.filter(F.col("kinds") > GRAM_ROWS), steps)).union(alone)
    one = F.struct("doc_id", "place").alias("one")
    repeats = steps.store(repeats.filter("copies > 1 OR end > 0").select(*key, one, "copies", "begin", "end"), "repeats")
    steps.remove("distinct-surroundings", "surroundings", "repeated-strings")

    found = anchors.join(repeats, key)
    in_part = F.struct("doc_id", "place") == F.col("one") if keep_first else F.col("copies") == 1
    begin, end = F.when(in_part, F.col("begin")).otherwise(0), F.when(in_part, F.col("end")).otherwise(F.col("size"))
    origin = F.col("place") - F.col("left")
    spans = found.filter(end - begin >= LENGTH).select("doc_id", F.struct((origin + begin).alias("begin"), (origin + end).alias("end")).alias("span"))
    spans = steps.store(spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "spans")
    steps.remove("repeated-grams", "repeats")
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary"
    )


def document_string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without any string that occurs twice, as a digest of what is left."""
    left = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
