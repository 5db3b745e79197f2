"""Operators over document tables, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import (
    decontamination,
    license_scan,
    line_dedup,
    near_dedup,
    quality_rules,
    substring_dedup,
)

SCHEMA = "doc_id bigint, text string, lang string, hashes int, row string"


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    stock = "the of and to in is that for".split() + [f"w{pick.randrange(10**6)}" for _ in range(60)]
    text = [pick.choice(stock) + ("." if k % 9 == 8 else "") for k in range(words)]
    return "\n".join(" ".join(text[k : k + 12]) for k in range(0, words, 12))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeated words, empty, blank, null and long texts."""
    base = [_prose(k, 150) for k in range(6)]
    near = base[0].split(" ")
    near[70] = "edited"
    shared = _prose(99, 60)
    return [
        *base, base[1], " ".join(near), f"{base[2]}\n{shared}\nend", f"start\n{shared}\n{base[3]}", base[4].upper(),
        None, "", " \n\t ", "one", "ONE", "spam " * 400, _prose(7, 9000), "é€😀 " * 80,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, whose names the operators also use inside."""
    rows = [(k, t, None if k % 5 == 0 else "en", k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, texts):
    for row in quality_rules.quality_verdicts(docs).collect():
        text, words = texts[row.doc_id] or "", _words(texts[row.doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if _words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


@pytest.mark.parametrize("options,percent", [({}, 80), ({"similar_percent": 85}, 85)])
def test_near_duplicates_match_brute_force(spark, docs, texts, options, percent):
    # Three of 150 words differ from the first text: a similarity between 0.80 and 0.85.
    words = re.split("( |\n)", texts[0])
    for k in (40, 120, 200):
        words[k] = "changed"
    texts = [*texts, "".join(words)]
    docs = docs.union(spark.createDataFrame([(len(texts) - 1, texts[-1], "en", 0, "x")], SCHEMA))
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, **options).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("gram_rows", [None, 2])
def test_repeated_strings_match_brute_force(docs, texts, keep_first, gram_rows, monkeypatch):
    if gram_rows:
        compare = substring_dedup._repeats

        def compare_few(keep_first, rows):
            assert rows.groupby("gram").size().max() <= gram_rows
            return compare(keep_first, rows)

        monkeypatch.setattr(substring_dedup, "GRAM_ROWS", gram_rows)
        monkeypatch.setattr(substring_dedup, "_repeats", compare_few)
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    met, expected = set(), {}
    for doc, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            part = d[k : k + 200]
            if (part in met) if keep_first else seen[part] > 1:
                gone[k : k + 200] = True
            met.add(part)
        expected[doc] = (len(d), int(gone.sum()), bytes(np.frombuffer(d, np.uint8)[~gone]))
    got = substring_dedup.remove_repeated_strings(docs, keep_first).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in got} == expected


def test_long_run_of_one_character(spark):
    """Every place of such a run files a gram; the run must neither fill a task nor lose its edges."""
    rows = [(0, "start " + "a" * 2_000_000 + " end"), (1, "b" * 199), (2, None), (3, "x" + "a" * 250 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in substring_dedup.remove_repeated_strings(docs, False).collect()}
    assert got == {0: (2_000_010, 2_000_000, 1, b"start  end"), 1: (199, 0, 0, b"b" * 199), 2: (0, 0, 0, b""), 3: (252, 250, 1, b"xy")}
    first = {r.doc_id: bytes(r.kept_bytes) for r in substring_dedup.remove_repeated_strings(docs, True).collect()}
    assert first[0] == b"start a end" and first[3] == b"xy"  # only the first 200 bytes of the run are new, and later strings cover all but one


def test_repeated_passages_go_once(docs, texts):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert {k: r.row for k, r in got.items()} == dict.fromkeys(range(len(texts)), "x")
    assert got[1].text == texts[1] and got[6].text == ""
    assert got[9].n_removed_lines == got[9].n_lines - 1 >= 2 and got[9].text == "start"
    kept = {line for r in got.values() if r.text for line in r.text.split("\n")}
    assert kept >= {line for t in texts if t for line in t.split("\n")} - {""}
    assert got[11].text is None and got[14].text == "one"


def test_short_passages_are_found_amid_other_text(spark):
    rows, expected = [], {}
    for k in range(60):
        size = k % 6 + 1
        shared = _prose(1000 + k, 12 * size) if size > 1 else _prose(1000 + k, 80).replace("\n", " ")
        for copy in range(2):
            before, after = (_prose(2000 + 10 * k + 2 * copy + side, 60) for side in (0, 1))
            rows.append((100 * copy + k, f"{before}\n{shared}\n\n{after}" if copy else f"{before}\n{shared}\n{after}"))
            expected[100 * copy + k] = (f"{before}\n{after}", size + 1, 1) if copy else (rows[-1][1], 0, 0)
    rows += [(300, "a\na\na\na"), (301, "\r\n\r\nx\r\n\r\ny"), (302, "x\r\n\r\ny\r\nz"), (303, "\n\na\na\n")]
    expected |= {300: ("a\na", 2, 1), 301: (rows[-3][1], 0, 0), 302: ("z", 3, 1), 303: ("", 5, 1)}
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines, r.n_removed_chunks) for r in got} == expected


def test_contamination_finds_edited_copies(spark, texts):
    item = _words(_prose(500, 30))
    edited = [w if k % 6 else "other" for k, w in enumerate(item)]
    found_in = [item, edited, item[:15] + ["more"] + item[15:], item[:10]]
    rows = [(k, f"{texts[k]} {' '.join(part)} {texts[5]}") for k, part in enumerate(found_in)]
    docs = spark.createDataFrame([*rows, (8, None), (9, "")], "doc_id bigint, text string")
    items = spark.createDataFrame([(3, " ".join(item)), (1, " ".join(item)), (2, None), (4, "a b")], "item_id bigint, text string")
    got = decontamination.contaminated_documents(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (2, 1)}
    assert decontamination.contaminated_documents(docs, items.limit(0)).count() == 0


def test_license_notices(spark, texts):
    rows = [(k, f"{texts[k]}\n{notice.upper()}\n{texts[3]}") for k, notice in enumerate(license_scan.NOTICES.values())]
    docs = spark.createDataFrame([*rows, (90, texts[2]), (91, None), (92, "")], "doc_id bigint, text string")
    got = {(r.doc_id, r.license) for r in license_scan.license_notices(docs).collect()}
    assert got >= set(enumerate(license_scan.NOTICES)) and max(doc for doc, _ in got) < 90


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (
        quality_rules.quality_verdicts, near_dedup.near_duplicates, line_dedup.drop_repeated_passages,
        substring_dedup.remove_repeated_strings, license_scan.license_notices,
    ):
        assert operator(none).count() == 0
