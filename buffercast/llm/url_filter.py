"""URL rules looked up in a cascade of Bloom filters.

A Bloom filter of listed keys also lets some others through. These are known, as the corpus names
every key that will ever be asked for: a second filter holds them, a third one the listed keys
that the second lets through, and so on until none is left. The first filter that a key
fails then tells for certain whether it is listed. The filters take a few bits a listed key, so
each task has them all and no URL is joined to a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buffercast.llm.shared import cut_lineage

# A filter up to this size is copied to every task; a list that needs a larger one is joined.
MAX_FILTER_BYTES = 64_000_000

# Words in the name of a host that lives off advertising, gambling, pills or pornography.
SPAM_WORDS = ("ad", "ads", "adult", "adserver", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot",
              "lottery", "payday", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")

RULES = "verdict string, host string, path string"
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


class Filter:
    """A Bloom filter; `level` gives each filter of a cascade hashes of its own."""

    def __init__(self, level: int, n_keys: int, false_share: float) -> None:
        self.level = level
        self.n_probes = max(1, round(-math.log2(false_share)))
        self.n_bits = 64 * math.ceil((1 + n_keys * self.n_probes / math.log(2)) / 64)
        self.bits = np.zeros(0, "u1")

    def probes(self, keys: list[str]) -> np.ndarray:
        """The bits of each key, one row per key."""
        hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k.encode(), self.level) for k in keys), "<u8")
        first, step = hashes.reshape(-1, 2, 1).swapaxes(0, 1)
        return ((first + step * np.arange(self.n_probes, dtype="u8")) % np.uint64(self.n_bits)).astype("i8")

    def may_hold(self, keys: list[str]) -> np.ndarray:
        at = self.probes(keys)
        return ((self.bits[at >> 3] >> (at & 7)) & 1).all(1)

    def fill(self, keys: DataFrame) -> Filter:
        """Sets the bits of the column `key`, byte by byte, combined in the tasks that find them."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = self.probes(batch["key"].tolist()).ravel()
                yield pd.DataFrame({"place": at >> 3, "bit": 1 << (at & 7)})

        found = (keys.mapInPandas(run, "place long, bit int").groupBy("place")
                 .agg(F.bit_or("bit").alias("bits")).toPandas())
        self.bits = np.zeros(self.n_bits >> 3, "u1")
        self.bits[found["place"]] = found["bits"]
        return self


def cascade(listed: DataFrame, keys: DataFrame) -> list[Filter] | None:
    """Filters that tell exactly which of `keys` are `listed` (both: distinct, column `key`).

    None if they would take more than MAX_FILTER_BYTES.
    """
    inside = cut_lineage(listed.join(keys, "key", "left_semi"))
    outside = keys.join(inside, "key", "left_anti")
    n_inside, n_outside = inside.count(), outside.count()
    # About as many keys pass the first filter as are listed; half of them pass each later one.
    share = min(0.5, max(n_inside, 1) / max(n_outside, 1))
    filters: list[Filter] = []
    while n_inside:
        made = Filter(len(filters), n_inside, share)
        if made.n_bits / 8 + sum(len(f.bits) for f in filters) > MAX_FILTER_BYTES:
            return None
        filters.append(made.fill(inside))

        def passing(batches: Iterator[pd.DataFrame], made: Filter = made) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[made.may_hold(batch["key"].tolist())]

        inside, outside = cut_lineage(outside.mapInPandas(passing, "key string")), inside
        n_inside, share = inside.count(), 0.5
    return filters


def is_listed(filters: list[Filter], keys: list[str]) -> np.ndarray:
    """Which keys are listed: those that fail no filter, or first fail one that holds unlisted keys."""
    listed = np.full(len(keys), len(filters) % 2 == 1)
    left = np.arange(len(keys))
    for made in filters:
        if not len(left):
            break
        passed = made.may_hold([keys[i] for i in left])
        listed[left[~passed]] = made.level % 2 == 1
        left = left[passed]
    return listed


def with_listed(df: DataFrame, listed: DataFrame, name: str) -> DataFrame:
    """`df` with the column `name`: those entries of its array `keys` that are `listed` (column `key`)."""
    filters = cascade(listed.select("key").distinct(), df.select(F.explode("keys").alias("key")).distinct())
    if filters is None:
        found = (df.select("keys").distinct().withColumn("key", F.explode("keys"))
                 .join(listed, "key", "left_semi").groupBy("keys").agg(F.collect_set("key").alias(name)))
        return df.join(found, "keys", "left").withColumn(name, F.coalesce(name, F.array().cast("array<string>")))
    lent = df.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("array<string>")
    def keep_listed(keys: pd.Series) -> pd.Series:
        each = keys.explode().dropna()
        codes, different = pd.factorize(each)
        each = each[is_listed(lent.value, list(different))[codes]]
        found = each.groupby(level=0).agg(list)
        return found.reindex(keys.index).map(lambda some: some if isinstance(some, list) else [])

    return df.withColumn(name, keep_listed("keys"))


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without `://` or for null."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: str, path: str, labels: int, slashes: int) -> Column:
    """Every rule that could fit: a host or domain above it, then the path up to one of its slashes."""
    def first(n: Column, most: int, make: object) -> Column:
        return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.least(n, F.lit(most))), make)).otherwise(F.array())

    names, steps = F.split(host, r"\."), F.split(path, "/")
    domains = first(F.size(names), labels, lambda i: F.array_join(F.slice(names, -i, i), "."))
    folders = first(F.size(steps) - 1, slashes, lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    return F.flatten(F.transform(domains, lambda d: F.transform(folders, lambda f: F.concat(d, f))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", spam_words: tuple[str, ...] = SPAM_WORDS) -> DataFrame:
    """`pages` with the column `judged`: host, path, rule and verdict (allow or block) of each URL.

    `rules` has verdict, host and path. A rule fits its host and all subdomains where the path
    begins with the rule's, which must end with a slash. The longest fitting rule decides (of
    equal ones that with the longer host; block, if a rule is there with both verdicts). `rule` is its
    host and path. URLs without a rule are blocked if a word of the host's name is one of `spam_words`,
    else allowed, and `rule` is null. A URL that is null or has no `://` has neither host nor
    path and is allowed. A column `judged` of `pages` is replaced.
    """
    labels, slashes, open_ended = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1),
        F.count_if(~F.endswith("path", F.lit("/")))).first()
    if open_ended:
        raise ValueError("the path of a rule must end with a slash")
    host, path = url_parts("url")
    urls = (pages.select(F.struct("*").alias("row"), F.col(url).alias("url"))
            .select("row", host.alias("host"), path.alias("path")))
    urls = urls.withColumn("keys", F.array_append(rule_keys("host", "path", labels or 1, slashes or 1), F.col("host")))
    hosts = urls.select(F.col("host").alias("key")).distinct()
    spam = hosts.where(F.arrays_overlap(F.split("key", "[^a-z]+"), F.lit(list(spam_words))))
    lists = {verdict: rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"))
             for verdict in ("allow", "block")} | {"spam": spam}
    for name, listed in lists.items():
        urls = with_listed(urls, listed, name)

    def ranked(verdict: str) -> Column:
        return F.transform(verdict, lambda key: F.struct(
            F.length(key).alias("length"), F.instr(key, "/").alias("host_length"),
            F.lit(verdict).alias("verdict"), key.alias("key")))

    best = F.array_max(F.concat(ranked("allow"), ranked("block")))
    judged = F.struct("host", "path", best["key"].alias("rule"), F.coalesce(
        best["verdict"], F.when(F.size("spam") > 0, "block").otherwise("allow")).alias("verdict"))
    return urls.select(*[F.col(f"row.`{c}`") for c in pages.columns if c != "judged"], judged.alias("judged"))


def url_verdicts(pages: DataFrame) -> DataFrame:
    """Per page: host, path, the site rule that decides (or null) and the verdict."""
    rules = pages.sparkSession.createDataFrame(SITE_RULES, RULES)
    return judge_urls(pages.select("page_id", "url"), rules).select("page_id", "judged.*")


# What url_verdicts returns for pages.
URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT row_number() OVER () AS id, page_id,
         translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2), '') AS path
  FROM pages),
rules(decision, rule_host, rule_path) AS (VALUES RULE_ROWS),
fitting AS (
  SELECT id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
         arg_max(decision, length(rule_host || rule_path)) AS decision
  FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY id)
SELECT page_id, host, path, rule, coalesce(decision, CASE WHEN list_has_any(
         regexp_split_to_array(host, '[^a-z]+'), [SPAM_WORDS]) THEN 'block' ELSE 'allow' END) AS verdict
FROM parts LEFT JOIN fitting USING (id)
""".replace("RULE_ROWS", ", ".join(map(str, SITE_RULES))).replace("SPAM_WORDS", str(SPAM_WORDS)[1:-1])
