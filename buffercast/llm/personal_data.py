r"""Personal data in texts: exact patterns, and a classifier taught by labelers that vote.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns that decide on
their own. Other strings only may be private: credentials, bank accounts, local phone numbers.
For those, three labelers vote yes, no or abstain: one by shape, one that looks the string up in
lists of known prefixes, bank countries and area codes, one by the words and characters in front. Expectation-maximisation estimates how far each can be trusted from the
votes on all texts, and the resulting probabilities teach a classifier that also decides where
all abstain.

Everything per text is a Spark column expression. The driver only sees counts of vote and
feature patterns, of which there are at most a few hundred. Where the patterns below use
possessive quantifiers or look behind, it is to stay linear on long runs; they match the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buffercast.llm.shared import cut_lineage

EXACT = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
POSSIBLE = {
    "secret": r"\b(?<![A-Za-z0-9_/+-])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_@/+-]|\.[A-Za-z0-9])",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?=[(0-9])(?<![0-9][\x20.)-]{0,2})(?<![+(0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-]|\.[A-Za-z0-9])",
}
PRIVATE_WORDS = ("token", "secret", "password", "passwd", "key", "auth", "credential", "login", "iban",
                 "account", "konto", "compte", "cuenta", "phone", "tel", "call", "mobile", "fax")
PUBLIC_WORDS = ("commit", "sha", "md5", "checksum", "hash", "digest", "etag", "isbn", "issn", "version",
                "build", "order", "invoice", "model", "part", "file")
CONTEXT_CHARS = 24
# How access keys of common services begin.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "hf_", "npm_", "pypi-",
                "pk_live_", "rk_live_", "sk_live_", "sk-", "xoxb-", "xoxp-")
# Digests of the empty text (MD5, SHA-1, SHA-256): public, though they look like keys.
PUBLIC_STRINGS = ("d41d8cd98f00b204e9800998ecf8427e", "da39a3ee5e6b4b0d3255bfef95601890afd80709",
                  "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")
# Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27,
    "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "PL": 28, "PT": 25, "RO": 24, "SA": 24,
    "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26}
# Area codes of North American numbers that are free to call, and so belong to companies.
COMPANY_AREAS = ("800", "833", "844", "855", "866", "877", "888")
LABELERS = ("shape", "listed", "context")
FEATURES = ("kind", "long", "quoted", "mixed_case")


def valid(kind: str, found: Column) -> Column:
    """Whether a match of an exact pattern holds as a whole."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less 9 above 9.
        turned = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d))
        total = F.aggregate(F.filter(turned, lambda d: d != ""), F.lit(0), lambda s, d: s + d.cast("int"))
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def matches(text: Column, kind: str) -> Column:
    """Array of (gap, found): each match with the text since the match before; last the rest.

    Null for texts without a match.
    """
    pattern = {**EXACT, **POSSIBLE}[kind]
    some = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))))
    return F.when(F.contains(text, F.lit("@")), some) if kind == "email" else some


def listed(kind: str, found: Column) -> Column:
    """The vote on a match by looking it up in the lists above."""
    if kind == "secret":
        return (F.when(F.lower(found).isin(*PUBLIC_STRINGS), 2)
                .when(found.rlike("^(?:" + "|".join(KEY_PREFIXES) + ")"), 1).otherwise(0))
    if kind == "account":
        lengths = F.create_map(*[F.lit(x) for pair in ACCOUNT_LENGTHS.items() for x in pair])
        length = F.try_element_at(lengths, F.left(found, F.lit(2)))
        return F.when(length == F.length(F.replace(found, F.lit(" "), F.lit(""))), 1).otherwise(2)
    area = F.regexp_extract(found, "[0-9]{3}", 0)
    # No area code begins with 0 or 1 or ends in 11.
    return F.when(area.isin(*COMPANY_AREAS) | area.rlike("^[01]|11$"), 2).otherwise(1)


def votes(kind: str, gap: Column, found: Column) -> dict[str, Column]:
    """1 for private, 2 for not, 0 for no opinion, by each labeler; and the classifier's features."""
    before = F.lower(F.right(gap, F.lit(CONTEXT_CHARS)))
    has = lambda words: before.rlike(r"(?:^|[^a-z])(?:" + "|".join(words) + r")s?(?:[^a-z]|$)")
    shapes = {"secret": r"^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$|[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]",
              "account": r"^[A-Z]{2}[0-9]{2}(?:\x20?[0-9]{4}){3}", "local_phone": r"^\(|-[0-9]{3}-"}
    return {
        "shape": F.when(found.rlike(r"(.)\1{5}|^[^0-9]*$|^[^a-zA-Z]{20,}$"), 2).when(found.rlike(shapes[kind]), 1).otherwise(0),
        "listed": listed(kind, found),
        "context": F.when(has(PUBLIC_WORDS) | before.rlike(r"[/_.#?&]$"), 2)
                    .when(has(PRIVATE_WORDS) | before.rlike(r"[:=]\s*[\"']?$"), 1).otherwise(0),
        "kind": F.lit(list(POSSIBLE).index(kind)),
        "long": (F.length(found) >= 32).cast("int"),
        "quoted": before.rlike("[\"']$").cast("int"),
        "mixed_case": (found.rlike("[a-z]") & found.rlike("[A-Z]")).cast("int"),
    }


def fit_classifier(docs: DataFrame, text: str = "text", rounds: int = 50) -> tuple[float, dict]:
    """Log odds that a possible span is private: a base, and what each feature value adds.

    Learnt from the votes on every possible span of `docs`. Without any, the base says no.
    """
    words = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    names = [*LABELERS, *FEATURES]

    def votes_on(kind: str) -> Column:
        real = F.filter(matches(F.col("text"), kind), lambda m: m["found"].isNotNull())
        return F.coalesce(F.transform(real, lambda m: F.struct(
            *[c.cast("int").alias(n) for n, c in votes(kind, m["gap"], m["found"]).items()])), F.array())

    rows = (words.select(F.explode(F.concat(*map(votes_on, POSSIBLE))).alias("v"))
            .groupBy(*[F.col(f"v.{n}").alias(n) for n in names]).count().collect())
    if not rows:
        return -1.0, {}
    # Start: the majority of the votes. Labelers are taken to be right more often than wrong.
    sides = [[{1: 1, 2: -1}.get(r[name], 0) for name in LABELERS] for r in rows]
    private = [1 / (1 + math.exp(-1.5 * sum(s))) for s in sides]
    total = sum(r["count"] for r in rows)
    for _ in range(rounds):
        prior = (sum(r["count"] * p for r, p in zip(rows, private)) + 1) / (total + 2)
        weights = []
        for i in range(len(LABELERS)):
            cast = sum(r["count"] for r, s in zip(rows, sides) if s[i])
            right = sum(r["count"] * (p if s[i] > 0 else 1 - p) for r, p, s in zip(rows, private, sides) if s[i])
            trust = min(max((right + 4) / (cast + 5), 0.55), 0.98)
            weights.append(math.log(trust / (1 - trust)))
        base = math.log(prior / (1 - prior))
        private = [1 / (1 + math.exp(-base - sum(w * x for w, x in zip(weights, s)))) for s in sides]
    yes = sum(r["count"] * p for r, p in zip(rows, private))
    adds = {}
    for name in names:
        for value in {r[name] for r in rows}:
            both = [(r["count"] * p, r["count"] * (1 - p)) for r, p in zip(rows, private) if r[name] == value]
            adds[name, value] = math.log((sum(b[0] for b in both) + 1) / (yes + 3)
                                         * (total - yes + 3) / (sum(b[1] for b in both) + 1))
    return math.log((yes + 1) / (total - yes + 1)), adds


def accepted(kind: str, gap: Column, found: Column, model: tuple[float, dict]) -> Column:
    """Whether a match counts: by its own rule, or by the classifier."""
    if kind in EXACT:
        return valid(kind, found)
    odds = F.lit(model[0])
    for name, value in votes(kind, gap, found).items():
        cases = [(v, add) for (n, v), add in model[1].items() if n == name]
        if cases:
            odds = odds + F.coalesce(*[F.when(value == v, add) for v, add in cases], F.lit(0.0))
    return odds > 0


def find_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, spans) per row of `docs`: spans of (kind, start, end), by kind and start.

    Positions count code points, end exclusive. Kinds are in the order of `EXACT`, then
    `POSSIBLE`. A null text is empty and has no spans; repeated rows each get theirs.
    """
    model = fit_classifier(docs, text)
    words = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kinds = [*EXACT, *POSSIBLE]
    lengths = [F.transform(matches(F.col("text"), kind), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("size"),
        accepted(kind, m["gap"], m["found"], model).alias("ok"))).alias(kind)
        for kind in kinds]
    rows = cut_lineage(words.select("key", *lengths)).withColumn("row", F.monotonically_increasing_id())
    # Positions are running sums over a text's matches, a few of all rows.
    before = Window.partitionBy("row", "kind").orderBy("i")
    spans = (reduce(DataFrame.unionByName, [
        rows.select("row", F.lit(i).alias("kind"), F.posexplode(kind).alias("i", "m")) for i, kind in enumerate(kinds)])
        .withColumn("end", F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(before))
        .where("m.ok and m.size is not null").select("row", F.struct("kind", (F.col("end") - F.col("m.size")).alias("start"), "end").alias("s"))
        .groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("spans")))
    named = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, kinds)), s["kind"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end")))
    return rows.select("row", "key").join(spans, "row", "left").select(F.col("key").alias(key), named.alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with every span replaced by its kind in brackets, such as [EMAIL]. Nulls stay."""
    model = fit_classifier(docs, text)

    def replaced(text: Column, kind: str) -> Column:
        parts = F.transform(matches(text, kind), lambda m: F.concat(m["gap"], F.when(
            m["found"].isNull(), "").when(accepted(kind, m["gap"], m["found"], model), f"[{kind.upper()}]")
            .otherwise(m["found"])))
        return F.coalesce(F.array_join(parts, ""), text)

    clean = F.col(text)
    for kind in [*EXACT, *POSSIBLE]:
        clean = bound(clean, lambda words: replaced(words, kind))
    return docs.withColumn(text, clean)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each exact kind, their digest, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    exact = F.filter("spans", lambda s: s["kind"].isin(*EXACT))
    return find_spans(docs).select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in EXACT],
        F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
