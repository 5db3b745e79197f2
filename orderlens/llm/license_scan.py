"""License notices in documents, found by MinHash over overlapping windows.

Texts are read in windows twice as long as a notice, each starting half a
window after the last, so every copy lies wholly in one. Window and notice are
compared by single minima (bands of one row). The number of bands follows from
the smallest similarity that a copy can have with its window, so that a copy is
missed with a probability below `MISS`. Candidates are confirmed by exact
shingle containment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import hash_words, shingles, small_batches

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS = 1e-4

#: Usual short notices and opening sentences of public licenses, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
}


@dataclass
class NoticeGroup:
    """Notices of similar length, with the minima of their shingle sets."""

    names: list[str]
    sets: list[np.ndarray]
    stride: int
    factors: np.ndarray
    lowest: np.ndarray


def _hashed(runs: np.ndarray, factor: np.uint32) -> np.ndarray:
    return (runs >> np.uint64(32)).astype(np.uint32) * factor


def notice_groups(notices: Mapping[str, str]) -> list[NoticeGroup]:
    """Group notices by length to the next power of two; those under five words cannot be told from chance."""
    words, firsts = hash_words(pa.array(list(notices.values()), pa.string()))
    by_size: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, start, end in zip(notices, firsts[:-1], firsts[1:]):
        if end - start >= SHINGLE_WORDS:
            own = np.unique(shingles(words[start:end], SHINGLE_WORDS))
            by_size.setdefault(1 << int(end - start - 1).bit_length(), []).append((name, own))
    groups = []
    for stride, members in by_size.items():
        least = min(len(own) for _, own in members) * MIN_CONTAINMENT / (2 * stride)
        bands = math.ceil(math.log(MISS) / math.log(1 - least))
        factors = np.random.Generator(np.random.PCG64(stride)).integers(0, 1 << 31, bands).astype(np.uint32) * np.uint32(2)
        factors += np.uint32(1)
        lowest = np.array([[_hashed(own, f).min() for f in factors] for _, own in members], np.uint32)
        groups.append(NoticeGroup([n for n, _ in members], [own for _, own in members], stride, factors, lowest))
    return groups


def _candidates(group: NoticeGroup, runs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """(document, notice, first word) of windows that share a minimum with a notice."""
    sizes = np.diff(firsts)
    blocks = -(-sizes // group.stride)
    doc = np.repeat(np.arange(len(sizes)), blocks)
    starts = firsts[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * group.stride
    inside = starts < len(runs)
    doc, starts = doc[inside], starts[inside]
    if not len(doc):
        return np.zeros((0, 3), np.int64)
    joined = np.append(doc[1:] == doc[:-1], False)
    found = np.zeros((len(group.names), len(doc)), bool)
    for factor, lowest in zip(group.factors, group.lowest.T):
        low = np.minimum.reduceat(_hashed(runs, factor), starts)
        low = np.where(joined, np.minimum(low, np.append(low[1:], low[-1])), low)
        for k, value in enumerate(lowest):
            found[k] |= low == value
    notice, window = np.nonzero(found)
    return np.stack([doc[window], notice, starts[window]], axis=1)


def _scan(groups: list[NoticeGroup], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, firsts = hash_words(batch.column("text"))
        runs = shingles(words, SHINGLE_WORDS)
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for group in groups:
            for doc, notice, start in _candidates(group, runs, firsts).tolist():
                end = min(start + 2 * group.stride, int(firsts[doc + 1]) - SHINGLE_WORDS + 1)
                window, own = runs[start : max(end, start)], group.sets[notice]
                hits = np.flatnonzero(np.isin(window, own))
                share = len(np.unique(window[hits])) / len(own)
                if share >= MIN_CONTAINMENT:
                    key = (doc, group.names[notice])
                    place = -(start - int(firsts[doc]) + int(hits[0]))
                    best[key] = max(best.get(key, (0.0, 0)), (share, place))
        rows = [(batch.column("doc_id")[d].as_py(), name, share, -at) for (d, name), (share, at) in best.items()]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "license", "containment", "word_no"]
        )


def license_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find the `notices` (name to text) in the texts of `docs` (doc_id, text; other columns are ignored).

    One row per document and notice found: doc_id, license (the name),
    containment (the share of the notice's five-word shingles that one window
    holds) and word_no, where the first of them starts. Case does not matter.
    Null and empty texts hold no notice; repeated rows are reported as often
    as they occur; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scan = partial(_scan, notice_groups(notices))
    return texts.mapInArrow(scan, "doc_id bigint, license string, containment double, word_no bigint")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
