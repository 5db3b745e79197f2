"""Rule-based quality verdicts for documents.

Two kinds of rules decide. The length and repetition rules look at one document
alone. The divergence rule compares its character-class and common-word
histograms with those of its language over the whole corpus, by Jensen-Shannon
distance: running text of one language has nearly constant shares of lower
case, capitals, marks and function words, while lists, shouting, symbol noise
and keyword stuffing do not.

Everything is column expressions over a document's own row, plus one grouping
by language for the references. A text is split into words once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored

#: Characters that separate words: space and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Eight frequent function words by language code. Other languages are compared by characters alone.
COMMON_WORDS = {
    "en": "the of and to in is that for".split(),
    "de": "der die und das den von zu mit".split(),
    "fr": "de la le et les des un que".split(),
    "es": "de la que el en y los se".split(),
}
#: Character classes, each counted in what the earlier ones left over; symbols come before, the rest after.
CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "marks": r"[.,;:?'\"()’-]+", "digits": r"\p{N}+", "letters": r"\p{L}+"}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts with fewer words have too noisy histograms; the divergence rule leaves them alone.
MIN_JUDGED_WORDS = 50
#: Largest accepted divergence, from 0 (the same shares) to 1 (nothing in common), for very long texts ...
MAX_DIVERGENCE = 0.13
#: ... and what shorter ones may have more for chance alone: this over the square root of their words.
LENGTH_ALLOWANCE = 0.5




def _repeated_window_words(docs: DataFrame) -> DataFrame:
    """Add `n_repeat_words`: the words in three-word windows that occur at least twice in their text.

    `hashes` holds one hash per word. Each window becomes one number, its hash
    above its place, so that sorting numbers brings equal windows together.
    The place takes the hash's low bits; the few windows that agree in the rest
    are compared again by their full hashes.
    """
    bits = F.col("bits")
    high = lambda x: F.call_function("shiftleft", F.call_function("shiftrightunsigned", x, bits), bits)
    word = lambda i: F.get("hashes", i)
    window = lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))
    docs = docs.withColumn("bits", F.length(F.bin(F.size("hashes"))))
    starts = F.slice(F.sequence(F.lit(0), F.size("hashes")), 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    docs = docs.withColumn("placed", F.sort_array(F.transform(starts, lambda i: high(window(i)).bitwiseOR(i))))
    at = lambda j: F.get("placed", j)
    alike = lambda j: F.call_function("shiftrightunsigned", at(j).bitwiseXOR(at(j + 1)), bits) == 0
    place = lambda x: (x - high(x)).cast("int")
    near = F.filter(F.sequence(F.lit(0), F.size("placed")), alike)
    near = F.array_distinct(F.flatten(F.transform(near, lambda j: F.array(place(at(j)), place(at(j + 1))))))
    docs = docs.withColumn("near", near)
    docs = docs.withColumn(
        "near", F.array_sort(F.transform("near", lambda i: F.struct(window(i).alias("w"), i.alias("i"))))
    )
    same = lambda x, j: F.coalesce(x.w == F.get("near", j).w, F.lit(False))
    twice = F.filter("near", lambda x, j: same(x, j - 1) | same(x, j + 1))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    return docs.withColumn("n_repeat_words", F.size(covered).cast("bigint"))


def _shares(counts: list[Column]) -> Column:
    """Counts as shares of their sum; null when there is nothing to count."""
    total = reduce(Column.__add__, counts).cast("double")
    return F.when(total > 0, F.array(*[n / total for n in counts]))


def _class_counts(rest: Column) -> list[Column]:
    """Characters of each class, the symbols and what is left, in `rest`: a text without lower case and spaces.

    The lower-case letters are those missing from `rest` among the `word_chars`.
    """
    counts = [F.col("word_chars") - F.length(rest), F.col("n_symbols")]
    rest = F.regexp_replace(rest, SYMBOLS, "")
    for pattern in CLASSES:
        left = F.regexp_replace(rest, pattern, "")
        counts.append(F.length(rest) - F.length(left))
        rest = left
    return [*counts, F.length(rest)]


def text_measures(docs: DataFrame) -> DataFrame:
    """The counts that the rules read, per document, with `class_shares` and `word_shares`.

    Columns: doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and the two histograms. A null text counts as empty; a
    histogram of nothing is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("rest"),
        lines.alias("lines"),
    )
    common = F.lit(None)
    for lang, words in COMMON_WORDS.items():
        common = F.when(F.col("lang") == lang, F.filter("words", lambda w: w.isin(words))).otherwise(common)
    out = out.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("rest") - F.length(F.regexp_replace("rest", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.regexp_replace("rest", r"\p{Ll}+", "").alias("rest"),
        common.alias("common"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    word_counts = []
    for k in range(8):
        word = F.element_at(F.create_map(*[F.lit(x) for lang, w in COMMON_WORDS.items() for x in (lang, w[k])]), F.col("lang"))
        word_counts.append(F.size("common") - F.size(F.array_remove("common", word)))
    word_counts.append(F.col("n_words") - F.size("common"))
    out = _repeated_window_words(out)
    return out.select(
        "doc_id",
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _shares(_class_counts(F.col("rest"))).alias("class_shares"),
        F.when(F.col("common").isNotNull(), _shares(word_counts)).alias("word_shares"),
    )


def language_references(measures: DataFrame) -> DataFrame:
    """Mean histograms by language, over the documents that pass the length and repetition rules."""
    mean = lambda name, size: F.array(*[F.avg(F.get(name, k)) for k in range(size)])
    return (
        measures.filter(~base_failed())
        .groupBy("lang")
        .agg(mean("class_shares", len(CLASSES) + 3).alias("class_mean"), mean("word_shares", 9).alias("word_mean"))
    )


def base_failed() -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def jensen_shannon(p: str, q: str) -> Column:
    """Distance of two columns of shares, from 0 to 1; 0 where either is null."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) / 2
    return F.coalesce(F.sqrt(F.greatest(total, F.lit(0.0))), F.lit(0.0))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document of `docs` (doc_id, text, lang; other columns are ignored).

    Returns doc_id, the counts of :func:`text_measures`, `base_failed`,
    `divergence` and `kept`. The divergence weighs the character classes twice
    and the common words once. A null or empty text has no words and fails.
    Rows are judged one by one, repeated ones alike. Texts below the minimum
    length are not compared with their language; a language without a word
    list, or a null one, is compared by characters alone. An empty table gives
    an empty result.
    """
    measures = stored(text_measures(docs), "text-measures")
    judged = measures.join(language_references(measures), "lang", "left")
    distance = jensen_shannon("class_shares", "class_mean") * 2 + jensen_shannon("word_shares", "word_mean")
    limit = MAX_DIVERGENCE + LENGTH_ALLOWANCE / F.sqrt("n_words")
    judged = judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        F.when(F.col("n_words") >= MIN_JUDGED_WORDS, distance / 3).otherwise(0.0).alias("divergence"),
        F.when(F.col("n_words") > 0, limit).otherwise(0.0).alias("limit"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("divergence") <= F.col("limit"))).drop("limit")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for the documents table."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
