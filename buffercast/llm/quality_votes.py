"""Text quality by weak supervision: rules vote good or bad or abstain, and their accuracies
are estimated from how they agree, without labels.

Expectation-maximisation runs over the vote patterns and how many documents have each. There
are at most 3^8 patterns, however many documents. A document's probability of being good then
is a sum of one weight per vote, so one failed rule doesn't reject it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from buffercast.llm.shared import cut_lineage

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = frozenset(w.encode() for w in (
    "the of and to in a is that for it as was with be by on not or are this have from at an "
    "der die das und in den von zu ist mit ein eine nicht auf sich für dem des "
    "le la les de des et un une est en que qui dans pour pas sur du avec "
    "el los las y del que en un una es por con para se no su").split())

# Rule: measure, then the ranges (low, high) within which it votes good and bad.
RULES = {
    "symbols": ("symbols_per_word", (0, 0.03), (0.1, np.inf)),
    "capitals": ("capital_share", (0, 0.15), (0.3, 1)),
    "repeats": ("repeat_share", (0, 0.1), (0.25, 1)),
    "lines": ("dup_line_share", (0, 0.2), (0.5, 1)),
    "stutter": ("stutter_share", (0, 0.02), (0.2, 1)),
    "common": ("common_share", (0.05, 0.8), (0, 0.02)),
    "sentences": ("stops_per_word", (0.02, 0.3), (0, 0.01)),
    "lengths": ("chars_per_word", (3, 12), (25, np.inf)),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_CAPITALS, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)])
_STOPS = re.compile(rb"[.?!:;](?=[\x20\x09-\x0D]|$)")


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """The counts of `COUNTS`, then the votes as a number with one base-3 digit per rule."""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    letters = len(data) - len(data.translate(None, _LETTERS))
    measures = {
        "symbols_per_word": symbols / max(n, 1),
        "capital_share": (len(data) - len(data.translate(None, _CAPITALS))) / max(letters, 1),
        "repeat_share": repeats / max(n, 1),
        "dup_line_share": dup_lines / max(len(lines), 1),
        "stutter_share": sum(map(eq, words, words[1:])) / max(n, 1),
        "common_share": sum(map(COMMON_WORDS.__contains__, words)) / max(n, 1),
        "stops_per_word": len(_STOPS.findall(data)) / max(n, 1),
        "chars_per_word": chars / max(n, 1),
    }
    votes = 0
    for name, good, bad in RULES.values():
        value = measures[name]
        votes = 3 * votes + (1 if good[0] <= value <= good[1] else 2 * (bad[0] <= value <= bad[1]))
    return n, chars, symbols, dup_lines, repeats, votes


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of words which occurs twice or more in the text."""
    if len(words) <= window:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    windows = [joined[a:b] for a, b in zip(starts[:len(words) - window + 1].tolist(),
                                           ends[window - 1:].tolist())]
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    twice = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
    edges = np.zeros(len(words) + 1, "int64")
    edges[:len(windows)] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the struct column `measures`: counts and votes. A null text has no words."""
    fields = [*COUNTS, "votes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t or "") for t in batch.column(text).to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, fields)],
                                             [*batch.schema.names, "measures"])

    schema = StructType([*docs.schema, StructField("measures", StructType(
        [StructField(f, LongType()) for f in fields]))])
    return docs.mapInArrow(run, schema)


def base_failed() -> Column:
    """Too short, or too much of the text repeats itself."""
    n = F.col("measures.n_words")
    return (n < MIN_WORDS) | (100 * F.col("measures.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def fit_weights(documents: DataFrame, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log odds that a document is good, and what a good and a bad vote of each rule add to them.

    Learnt from the votes of all rows. For both kinds of document, each rule has its own share
    of good votes among those it casts. The start calls a document bad for any bad vote; rules
    whose bad votes are common among documents that all else calls good then lose weight.
    """
    patterns = documents.groupBy("measures.votes").count().collect()
    votes = np.array([[p.votes // 3 ** i % 3 for i in reversed(range(len(RULES)))] for p in patterns],
                     "int64").reshape(-1, len(RULES))
    n = np.array([p["count"] for p in patterns], float)
    good = np.where((votes == 2).any(1), 0.1, 0.95)
    for _ in range(rounds):
        shares = []
        for weight, start in ((n * good, 0.99), (n * (1 - good), 0.5)):
            up, down = weight @ (votes == 1), weight @ (votes == 2)
            shares.append((up + 10 * start) / (up + down + 10))
        of_good = np.clip(shares[0], 0.9, 0.999)
        of_bad = np.clip(shares[1], 0.01, of_good)
        prior = (n @ good + 9) / (n.sum() + 10)
        base = float(np.log(prior / (1 - prior)))
        adds = np.log([of_good / of_bad, (1 - of_good) / (1 - of_bad)])
        good = 1 / (1 + np.exp(-base - (votes == 1) @ adds[0] - (votes == 2) @ adds[1]))
    return base, adds


def good_probability(weights: tuple[float, np.ndarray]) -> Column:
    """Posterior probability that a document with these `measures` is good."""
    odds = F.lit(weights[0])
    for i, (up, down) in enumerate(weights[1].T[::-1].tolist()):
        vote = F.floor(F.col("measures.votes") / 3 ** i) % 3
        odds = odds + F.when(vote == 1, up).when(vote == 2, down).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its counts, base_failed, p_good, and kept (base passed and p_good >= 0.5)."""
    rows = cut_lineage(measured(docs.select("doc_id", "text")).select("doc_id", "measures"))
    return (rows.select("doc_id", *[f"measures.{c}" for c in COUNTS], base_failed().alias("base_failed"),
                        good_probability(fit_weights(rows)).alias("p_good"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def good_documents(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that `quality_report` rejects. Keeps all columns and repeated rows."""
    weights = fit_weights(measured(docs.select("text")))
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return (measured(whole).where(~base_failed() & (good_probability(weights) >= 0.5)).select("row.*"))
