"""Removal of passages that repeat across documents, in whole lines.

Every two neighbouring lines of a text are a passage, and so is every long line
alone. Passages whose bytes occur earlier in the corpus are dropped. As they
overlap, a longer repeat goes from its first line to its last, wherever it
stands and whatever surrounds it.

Texts are shuffled at most once. Finding repeats moves one hash per passage,
and only passages whose hash repeats are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored

#: Characters from which on a line is a passage of its own; about 50 short words.
LONG_LINE = 200
_BLANK = " \t\r\n\f\v"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def lines_of(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; they join to `text` with line breaks."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def passages_of(text: Column) -> Column:
    """At 2 k, lines k and k + 1 as one string; at 2 k + 1, line k if it is long; otherwise null.

    White space at the end does not count, so that a passage is the same before
    a blank line and at the end of a text.
    """

    def passage(lines: Column, place: Column) -> Column:
        line, following = (F.get(lines, F.shiftright(place, 1) + k) for k in (0, 1))
        pair = F.when(F.trim(line, F.lit(_BLANK)) != "", F.concat(line, F.lit("\n"), following))
        alone = F.when(F.length(line) >= LONG_LINE, line)
        return F.rtrim(F.when(place % 2 == 0, pair).otherwise(alone), F.lit(_BLANK))

    places = lambda lines: F.sequence(F.lit(0), 2 * F.size(lines) - 1)
    return _let(lines_of(text), lambda lines: F.transform(places(lines), lambda place: passage(lines, place)))


def _repeated_lines(texts: DataFrame) -> DataFrame:
    """Lines in passages whose bytes occur earlier: (doc_id, text_hash, drops), drops being their sorted numbers."""
    key = ["doc_id", "text_hash", "place"]
    each = texts.select("doc_id", "text_hash", F.posexplode(passages_of(F.col("text"))).alias("place", "passage"))
    hashes = stored(
        each.filter("passage <> ''").select(*key, F.xxhash64("passage").alias("passage_hash")), "passage-hashes"
    )
    repeated = stored(
        hashes.groupBy("passage_hash")
        .agg(F.min(F.struct(*key)).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("passage_hash", "first"),
        "repeated-passages",
    )
    is_first = F.struct(*key) == F.col("first")
    # Of three equal lines, the second pair shares a line with the first one, which stays.
    overlaps = F.struct("doc_id", "text_hash", F.col("place") - 2) == F.col("first")
    line = F.shiftright("place", 1)
    lines = F.when(F.col("place") % 2 == 1, F.array(line)).when(overlaps, F.array(line + 1)).otherwise(F.array(line, line + 1))
    marks = (
        hashes.join(repeated, "passage_hash")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("place", "passage_hash", is_first.alias("first"), lines.alias("lines"))).alias("marks"))
    )
    pick = lambda passages: F.transform("marks", lambda m: m.withField("text", F.get(passages, m.place)))
    marked = texts.join(marks, ["doc_id", "text_hash"])
    marked = marked.select("doc_id", "text_hash", F.inline(_let(passages_of(F.col("text")), pick)))
    marked = stored(marked, "marked-passages")
    firsts = marked.filter("first").select("passage_hash", F.col("text").alias("first_text")).distinct()
    same = marked.filter("NOT first").join(stored(firsts, "first-passages"), "passage_hash").filter("text = first_text")
    drops = F.array_sort(F.array_distinct(F.flatten(F.collect_set("lines"))))
    return same.groupBy("doc_id", "text_hash").agg(drops.alias("drops"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove passages that already occur earlier in the corpus: two or more lines, or one of 200 characters.

    `docs` needs doc_id and text; its other columns are returned as they are,
    followed by `n_lines` of the input text, `n_removed_lines` and
    `n_removed_chunks`, the runs of lines removed. The copy in the smallest
    doc_id, and there the first one, is kept; every line that goes has an equal
    one that stays. Blank lines go with the line before them and do not count
    as lines of a passage. A text of which nothing else is left becomes empty.
    Null texts and rows without a doc_id do not change. Repeated rows of one
    document count as one and stay alike. An empty table stays empty.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    texts = rows.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text_hash", "text")
    joined = rows.join(_repeated_lines(texts), ["doc_id", "text_hash"], "left")

    def remaining(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "drops")
        return F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n")

    # Only texts that lose something are cut into lines again.
    left = F.when(F.col("drops").isNotNull(), _let(lines_of(F.col("text")), remaining)).otherwise(F.col("text"))
    joined = joined.withColumn("left", left)
    emptied = F.col("drops").isNotNull() & (F.trim("left", F.lit(_BLANK)) == "")
    count = lambda text: F.coalesce(F.size(F.split(text, "\n")), F.lit(0))
    n_left = F.when(emptied, 0).otherwise(count("left"))
    starts = F.filter("drops", lambda k, i: (i == 0) | (F.get("drops", i - 1) != k - 1))
    kept_text = F.when(emptied, "").otherwise(F.col("left"))
    return joined.select(
        *[kept_text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns],
        count("text").cast("bigint").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(count("text") - n_left).cast("bigint").alias("n_removed_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size(starts)).cast("bigint").alias("n_removed_chunks"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without the passages that repeat across documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_passages(docs.select("doc_id", "text"))
