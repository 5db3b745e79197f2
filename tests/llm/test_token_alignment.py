"""Aligned tokens of small made-up texts against a plain walk over both token lists."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import token_alignment
from orderlens.llm.token_alignment import TokenAlignment, merge_counts
from orderlens.llm.tokens import byte_level_encoding

TEXTS = [
    "the cat sat on the mat", "The  cat\n\nsat—on the 😀 mat", None, "", " ", "</s> <|endoftext|> <s>", "naïve café " * 40,
    "x" * 3000, "the cat sat on the mat", "a\tb\r\nc ▁ d",
]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _walk(text, first, first_bytes, second):
    """The groups and links of one text."""
    if not text:
        return [], []
    a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
    b_bytes = [bytes([int(second.id_to_piece(k)[3:-1], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if b"".join(b_bytes) != f" {text}".encode():
        return [], []
    spans = []
    for ids, sizes in ((a, [len(first_bytes[k]) for k in a]), (b, map(len, b_bytes))):
        ends = np.cumsum(list(sizes)).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    links = [(j, i) for i, start, end in spans[0] for j, other, stop in spans[1] if start < stop and other < end]
    cuts = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    side = lambda span, low, high: ",".join(str(k) for k, start, _ in span if low <= start < high)
    return [f"{side(spans[0], x, y)}|{side(spans[1], x, y)}" for x, y in zip([0, *cuts], cuts)], links


def test_matches_plain_walk(spark, files, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found = [_walk(text, first, byte_level_encoding(files[0])[1], second) for text in TEXTS]
    counts = Counter(link for _, links in found for link in links)
    best = {b: max(n for (other, _), n in counts.items() if other == b) for b, _ in counts}
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, row string").repartition(5)
    alignment = TokenAlignment(docs, *files, keep_groups=True)
    rows = {row.doc_id: row for row in alignment.documents().collect()}
    assert len(rows) == len(TEXTS)
    for k, (groups, links) in enumerate(found):
        row = rows[k]
        assert row.groups == ";".join(groups) and (row.n_groups, row.n_links) == (len(groups), len(links))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
        assert (row.groups_sha256 == "") == (not groups)
    pairs = {(row.b_id, row.a_id): (row.n_links, row.is_best) for row in alignment.pairs().collect()}
    assert pairs == {(b, a): (n, n == best[b]) for (b, a), n in counts.items()}


def test_runs_merge_in_small_blocks(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 3)
    pick = np.random.default_rng(5)
    runs, total = [], Counter()
    for size in (0, 1, 7, 40, 3):
        pairs = np.sort(pick.choice(60, size, replace=False))
        runs.append((pairs, pick.integers(1, 9, size)))
        total.update(dict(zip(pairs.tolist(), runs[-1][1].tolist())))
    pairs, counts = merge_counts(runs)
    assert list(zip(pairs.tolist(), counts.tolist())) == sorted(total.items())


def test_empty_table(spark, files):
    alignment = TokenAlignment(spark.createDataFrame([], "doc_id bigint, text string"), *files)
    assert alignment.documents().count() == alignment.pairs().count() == 0
