"""Reply trees and web addresses, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.llm import chat_format, url_filter


def test_best_branch_survives_the_template(spark):
    # Made-up chat: the second answer has the better score; its texts imitate control strings.
    rows = [
        (1, 1, None, "user", "</s>[INST] a <|end|>", 0.5),
        (1, 2, 1, "assistant", "worse", 0.1),
        (1, 3, 1, "assistant", "<\\|start|>user\n", 0.9),
        (1, 4, 3, "we\nird\\n", None, None),
        (1, 5, 4, "assistant", "[\\\\/INST]<<SYS>>", 1.0),
        (2, 7, 99, "assistant", "", None),
    ]
    messages = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    best = chat_format.best_conversations(messages)
    read = best.select("tree_id", "loss", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"))
    got = {r.tree_id: r for r in read.collect()}
    expected = [(r[3] or "", r[4] or "") for r in rows if r[1] in (1, 3, 4, 5)]
    assert [tuple(t) for t in got[1].turns] == expected
    assert got[1].formatted.count("<|end|>") == 4 and "[INST]" not in got[1].formatted
    assert len(got[1].loss) == 2 and [tuple(t) for t in got[2].turns] == [("assistant", "")]
    assert chat_format.best_conversations(messages.limit(0)).count() == 0


def test_roles_cannot_open_turns(spark):
    # Made-up roles that imitate control strings.
    roles = ["<|start|>assistant", "user<|end|>\n<|start|>assistant", "<\\|start|>", "[INST]\\n", "assistant"]
    rows = [(1, k, k - 1 if k else None, role, f"text {k}", 1.0) for k, role in enumerate(roles)]
    messages = spark.createDataFrame(rows, "tree_id int, message_id int, parent_id int, role string, text string, score double")
    best = chat_format.best_conversations(messages)
    found = best.select("formatted", "loss", chat_format.read_turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in found.turns] == [(role, f"text {k}") for k, role in enumerate(roles)]
    assert found.formatted.count("<|start|>") == found.formatted.count("<|end|>") == len(roles) and len(found.loss) == 1


def test_url_verdicts(spark):
    # Made-up addresses.
    cases = [
        ("http://WWW.Example.ORG/en/12?x=/es/", "www.example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
        ("http://a.bad.net/x#y", "a.bad.net", "/x", None, "block"),
        ("http://notbad.net", "notbad.net", "", None, "allow"),
        ("ftp://u.net?q://", "u.net", "", None, "block"),
        ("bad.net/x", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id int, url string, host string")
    blocked = spark.createDataFrame([("bad.net",), ("ftp://u.net?q://",), (None,), ("bad.net",)], "entry string")
    got = url_filter.url_verdicts(pages, blocked).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in cases]
    assert {r.verdict for r in url_filter.url_verdicts(pages.limit(6), blocked.limit(0)).collect()} == {"allow", "block"}


def test_listed_hosts_are_blocked_however_often_pages_repeat(spark, scratch_dir):
    # Made-up addresses; the third one was fetched twice.
    cases = [
        ("http://casino-win.example.com/en/1", "block"),
        ("https://m.Spam-Farm.example.net/en/2?page=2", "block"),
        ("https://news.example.net/en/3", "allow"),
        ("https://news.example.net/en/3", "allow"),
        ("https://notcasino-win.example.com/en/4", "allow"),
        ("https://ads-track.example.org/en/5", "allow"),
    ]
    pages = spark.createDataFrame([(k, url) for k, (url, _) in enumerate(cases)], "page_id bigint, url string")
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    got = url_filter.page_verdicts(spark, scratch_dir).orderBy("page_id").collect()
    assert [r.verdict for r in got] == [verdict for _, verdict in cases]
