"""All stages of the corpus pipeline in a row, on small made-up documents."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed: int, lines: int) -> str:
    pick = random.Random(seed)
    stock = "the of and to in is that for it as was with".split()
    word = lambda: pick.choice(stock) if pick.random() < 0.5 else "".join(pick.choice(["ka", "lo", "mi", "ten", "ru", "sha"]) for _ in range(3))
    return "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(lines))


def _write(spark, folder: str, texts: list[str | None], items: list[str]) -> None:
    docs = [(k, text, "en", "made-up", len(text or "")) for k, text in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    items = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    items.write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_each_stage_takes_effect(spark, scratch_dir):
    item, shared = _prose(900, 3), _prose(901, 6)
    clean = [_prose(k, 20) for k in range(30)]
    # Every second line of the near copy differs in a word, so no two lines in a row are repeated.
    words = clean[3].split()
    lines = [words[k : k + 30] for k in range(0, len(words), 30)]
    clean[3] = "\n".join(map(" ".join, lines))
    near = "\n".join(" ".join([*line[:-1], "changed"] if k % 2 else line) for k, line in enumerate(lines))
    texts = [*clean, near, f"{clean[4]}\n{item}", f"{_prose(50, 20)}\n{shared}", f"{shared}\n{_prose(51, 20)}", "spam " * 300, "short", "", None]
    texts[31] = f"{_prose(52, 20)}\n{item}"
    _write(spark, scratch_dir, texts, [item])
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/stage-{k}")
        before, docs = docs.columns, spark.read.parquet(f"{scratch_dir}/stage-{k}")
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == before
        kept.append({row.doc_id: row for row in docs.collect()})
    good, fresh, distinct, untested, packed = kept
    assert not set(range(34, 38)) & set(good) and len(good) >= 32
    assert shared in fresh[32].text and shared not in fresh[33].text and fresh[33].n_chars == len(fresh[33].text)
    assert not {3, 30} <= set(distinct) and 31 in distinct
    assert set(untested) == set(distinct) - {31} and set(packed) == set(untested)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = sum(len(tokenizer.encode(row.text, add_special_tokens=False).ids) + 1 for row in untested.values())
    assert sum(row.length for row in docs.collect()) == total
    assert corpus_pipeline.run(spark, scratch_dir).count() == docs.count()


def test_no_documents(spark, scratch_dir):
    _write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
