"""Verdicts on web addresses: path rules first, then a list of blocked entries.

The list becomes arrays of sorted 64-bit xxhash digests, one per part of the
digest range. A task maps its array from a file of its own, finds digests by
binary search, and compares the full strings of what it finds, so a collision
cannot block a page. Addresses meet the array as distinct keys: a host that
fills a third of the pages is looked up once.
"""

from __future__ import annotations

import string
import tempfile
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.intermediate import stored

#: (host and path prefix, verdict); a rule covers all subdomains of its host.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Hosts that are blocked with their subdomains where no rule decides: betting, adult pages, drug sales, link farms, trackers.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{top}"
    for site in ("casino-win", "free-bets", "adult-x", "cheap-pills", "spam-farm", "ads-track")
    for top in ("com", "net", "org")
)
#: Keys, and listed entries, that one task looks up at a time on average.
PART_KEYS = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of an address; both are empty without `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        owner, slash, start = rule.partition("/")
        fits = ((host == owner) | host.endswith("." + owner)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _find(keys: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
    if not len(keys) or not len(listed):
        return keys[["key"]][:0]
    listed = listed.sort_values("digest", kind="stable")
    with tempfile.TemporaryFile() as file:
        listed["digest"].to_numpy(np.int64).tofile(file)
        file.flush()
        digests = np.memmap(file, np.int64, "r")
        wanted, entries = keys["digest"].to_numpy(np.int64), listed["entry"].to_numpy()
        first, last = (np.searchsorted(digests, wanted, side) for side in ("left", "right"))
        hits = [k for k in np.flatnonzero(first < last) if keys["key"].iat[k] in entries[first[k] : last[k]]]
        del digests
    return keys[["key"]].iloc[hits]


def listed_keys(keys: DataFrame, blocked: DataFrame) -> DataFrame:
    """The distinct strings of `keys` (key) that `blocked` (entry) lists."""
    keys = stored(keys.filter("key IS NOT NULL").distinct().withColumn("digest", F.xxhash64("key")), "url-keys")
    blocked = blocked.select(F.col("entry").cast("string").alias("entry")).filter("entry IS NOT NULL").distinct()
    blocked = stored(blocked.withColumn("digest", F.xxhash64("entry")), "url-list")
    parts = max(keys.count(), blocked.count()) // PART_KEYS + 1
    part = F.pmod(F.col("digest"), F.lit(parts)).alias("part")
    return keys.groupBy(part).cogroup(blocked.groupBy(part)).applyInPandas(_find, "key string")


def url_verdicts(pages: DataFrame, blocked: DataFrame, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every page of `pages` (page_id, url; other columns are ignored).

    `blocked` lists entries in one column, `entry`: a whole address, or a host
    that stands for its subdomains too. Returns page_id, host, path, rule and
    verdict. The longest matching rule decides; without one, a page is blocked
    if its address, host or a parent of the host is listed. Null addresses and
    those without `://` have no host and are allowed. Repeated rows get equal
    verdicts; an empty list blocks nothing; no pages give no rows.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    keys = F.when(F.col("found").isNull() & (F.col("host") != ""), F.array_union(F.array("url"), parents))
    open_pages = judged.select("page_id", F.explode(keys).alias("key"))
    hits = open_pages.join(stored(listed_keys(open_pages.select("key"), blocked), "listed-keys"), "key")
    hits = hits.select("page_id", F.lit("block").alias("listed")).distinct()
    verdict = F.coalesce("found.verdict", "listed", F.lit("allow")).alias("verdict")
    return judged.join(hits, "page_id", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the pages table by the default rules and blocked hosts."""
    blocked = spark.createDataFrame([(host,) for host in BLOCKED_HOSTS], "entry string")
    return url_verdicts(spark.read.parquet(f"{data_dir}/pages.parquet"), blocked)
