"""Scores of texts under a language model that predicts by partial matching.

The model predicts each byte from the bytes before it, by what followed the longest of these
contexts that training texts had. A byte that never followed it costs an escape, whose
probability grows with the number of different bytes seen there, and is looked up after the
next shorter context, where the bytes already ruled out are left out of the count.

Counts come from all training texts and none is left out. They stay in a partitioned table, which
prices every string. Each task gets the prices of the most frequent strings, whose number has a
fixed bound however large the corpus is; what a text has besides those is joined to the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.llm.shared import cut_lineage

CONTEXT = 5
# A byte string or a word that makes up one in so many is looked up in each task; the others are joined.
HEAD_GRAMS = 1 << 22
HEAD_SHARE = 1 << 18
SMOOTHING = 0.1
BLOCK_BYTES = 4_000_000
# A task scores so many characters at a time, since what it makes of them takes many times their size.
SCORED_CHARS = 1_000_000
# Orders whose strings are few in any corpus, so that every task can have them all.
SHORT_ORDERS = 2
TRIE_ROWS = 500_000
SLICE = 1 << 17


def last_bytes(k: int) -> int:
    """Bit mask for the last k bytes of a string held as a signed 64-bit number."""
    return (1 << 8 * k) - 1


def normalised(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case."""
    return text.encode().lower().split()


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the bytes before it as one number, and where each text begins.

    Each text ends with the end mark; before its first byte stand as many end marks as the
    context is long.
    """
    data = np.frombuffer(b"".join(b"\n" * CONTEXT + t + b"\n" for t in texts), "u1")
    sizes = np.fromiter(map(len, texts), "i8", len(texts)) + 1
    starts = np.cumsum(sizes) - sizes
    codes = data[:len(data) - CONTEXT].astype("i8")
    for place in range(1, CONTEXT + 1):
        codes <<= 8
        codes |= data[place:len(data) - CONTEXT + place]
    keep = np.ones(len(codes), bool)
    gaps = (starts + sizes + CONTEXT * np.arange(len(texts)))[:-1]
    keep[(gaps[:, None] + np.arange(CONTEXT)).ravel()] = False
    return codes[keep], starts


def blocks(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def row_groups(batch: pd.DataFrame, chars: int = SCORED_CHARS) -> Iterator[pd.DataFrame]:
    """All rows of a batch in order, in frames whose texts have about `chars` characters."""
    for _, rows in batch.groupby(batch["text"].str.len().cumsum() // chars):
        yield rows


def merge(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.add.reduceat(counts, first)


def training_counts(docs: DataFrame) -> DataFrame:
    """Rows (gram, word, n, log10) of the texts: byte strings, then words (the end of a text: empty).

    log10 is the price of a byte string that training texts have in full. Tasks count what they read,
    so one shuffle by context serves both the sums and the prices.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[bytes] = Counter()
        found = [], []

        def texts() -> Iterator[bytes]:
            for text in chain.from_iterable(batch["text"] for batch in batches):
                said = normalised(text)
                words.update(said)
                words[b""] += 1
                yield b" ".join(said)

        for block in blocks(texts()):
            codes, counts = np.unique(grams(block)[0], return_counts=True)
            found[0].append(codes)
            found[1].append(counts)
            if len(found[0]) == 8:
                found = tuple([x] for x in merge(*map(np.concatenate, found)))
        if found[0]:
            codes, counts = merge(*map(np.concatenate, found))
            for at in range(0, len(codes), 100_000):
                yield pd.DataFrame({"gram": codes[at:at + 100_000], "word": None,
                                    "n": counts[at:at + 100_000]})
        items = list(words.items())
        for at in range(0, len(items), 100_000):
            some = items[at:at + 100_000]
            yield pd.DataFrame({"gram": None, "word": [w for w, _ in some], "n": [n for _, n in some]})

    context = Window.partitionBy("context", "word")
    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, "gram long, word binary, n long")
            .withColumn("context", F.shiftright("gram", 8)).repartition("context", "word")
            .groupBy("context", "gram", "word").agg(F.sum("n").alias("n"))
            .select("gram", "word", "n", F.when(F.col("gram").isNotNull(), F.log10(
                F.col("n") / (F.sum("n").over(context) + F.count("*").over(context)))).alias("log10")))


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in sorted `values`, -1 where absent."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


class Trie:
    """Counts of byte strings of one order after another, as sorted arrays.

    For the contexts of each order: `total` counts what followed them, `kinds` the different
    bytes, and `ruled_out` what the same bytes count after the next shorter context.
    """

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.grams, self.counts = [g for g, _ in orders], [n for _, n in orders]
        self.contexts, self.total, self.kinds, self.ruled_out = [], [], [], []
        for k, (codes, counts) in enumerate(orders):
            contexts, first = np.unique(codes >> 8, return_index=True)
            self.contexts.append(contexts)
            self.total.append(np.add.reduceat(counts, first) if len(codes) else counts)
            self.kinds.append(np.diff(np.r_[first, len(codes)]))
            if k and len(codes):
                shorter = find(self.grams[k - 1], codes & last_bytes(k))
                self.ruled_out.append(np.add.reduceat(self.counts[k - 1][shorter], first))
            else:
                self.ruled_out.append(np.zeros(len(contexts), "i8"))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the bytes before it."""
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        out_n, out_kinds = np.zeros(len(codes), "i8"), np.zeros(len(codes), "i8")
        for k in range(len(self.grams) - 1, -1, -1):
            own = codes[left] & last_bytes(k + 1)
            context = find(self.contexts[k], own >> 8)
            known = context >= 0
            total, escapes = np.zeros(len(left), "i8"), np.zeros(len(left), "i8")
            total[known] = self.total[k][context[known]] - out_n[left[known]]
            escapes[known] = self.kinds[k][context[known]] - out_kinds[left[known]]
            at = find(self.grams[k], own)
            hit = at >= 0
            out[left[hit]] += np.log10(self.counts[k][at[hit]] / (total + escapes)[hit])
            gone = ~hit & (escapes > 0)
            out[left[gone]] += np.log10(escapes[gone] / (total + escapes)[gone])
            gone = ~hit & known
            out_n[left[gone]] = self.ruled_out[k][context[gone]]
            out_kinds[left[gone]] = self.kinds[k][context[gone]]
            left = left[~hit]
        out[left] -= np.log10(256 - out_kinds[left])
        return out


class Prices:
    """log10 probabilities of some strings, given in ascending order; the most frequent by hash."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, log10s: np.ndarray) -> None:
        self.codes, self.log10s = codes, np.r_[log10s, np.nan]
        self.bits = max(10, int(len(codes)).bit_length() + 1)
        self.slots = np.full(1 << self.bits, -1)
        self.by_slot = np.zeros(1 << self.bits)
        by_count = np.argsort(counts, kind="stable")
        slot = self.slot(codes[by_count])
        self.slots[slot] = codes[by_count]
        self.by_slot[slot] = log10s[by_count]

    def slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * -0x61C8864680B583EB) >> (64 - self.bits)) & ((1 << self.bits) - 1)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The price of each string, NaN where it is not among these."""
        out = np.empty(len(codes))
        # In slices, so that what is made on the way stays small.
        for at in range(0, len(codes), SLICE):
            some = codes[at:at + SLICE]
            slot = self.slot(some)
            found = self.by_slot[slot]
            rest = np.flatnonzero(self.slots[slot] != some)
            found[rest] = self.log10s[find(self.codes, some[rest])]
            out[at:at + SLICE] = found
        return out


def unseen_prices(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows (gram, log10) for the strings `wanted`, none of which is in `counts`.

    Strings with the same two bytes before the last meet in one task. It then has all that
    followed any longer context of theirs, and gets the counts for the shorter ones.
    """
    short = []
    for k in range(SHORT_ORDERS):
        level = counts.groupBy(F.col("gram").bitwiseAND(F.lit(last_bytes(k + 1))).alias("gram")).agg(
            F.sum("n").alias("n")).toPandas().sort_values("gram")
        short.append((level["gram"].to_numpy("i8"), level["n"].to_numpy("i8")))

    def price(rows: pd.DataFrame) -> pd.DataFrame:
        codes, n = rows["gram"].to_numpy("i8"), rows["n"].to_numpy("i8")
        asked, codes, n = codes[n == 0], codes[n > 0], n[n > 0]
        if not len(asked):
            return pd.DataFrame({"gram": asked, "log10": np.zeros(0)})
        longer = [merge(codes & last_bytes(k + 1), n) if len(codes) else (codes, n)
                  for k in range(SHORT_ORDERS, CONTEXT + 1)]
        return pd.DataFrame({"gram": asked, "log10": Trie(short + longer).log10(asked)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= TRIE_ROWS:
                rows = pd.concat(held)
                whole = (rows["before"] != rows["before"].iloc[-1]).to_numpy()
                if whole.any():
                    yield price(rows[whole])
                held = [rows[~whole]]
                size = len(held[0])
        if held:
            yield price(pd.concat(held))

    before = F.shiftright("gram", 8).bitwiseAND(F.lit(last_bytes(SHORT_ORDERS))).alias("before")
    return (counts.select("gram", "n", before).unionByName(wanted.select("gram", F.lit(0).cast("long").alias("n"), before))
            .repartition("before").sortWithinPartitions("before").mapInPandas(run, "gram long, log10 double"))


def priced_block(texts: list[bytes], often: Prices) -> tuple[list[float], list[np.ndarray], list[np.ndarray]]:
    """For each text, the sum of the prices in `often`, the different strings it lacks, and how often each is there."""
    codes, starts = grams(texts)
    log10s = often.log10(codes)
    at = np.flatnonzero(np.isnan(log10s))
    log10s[at] = 0
    owner, some = np.searchsorted(starts, at, side="right") - 1, codes[at]
    order = np.lexsort((some, owner))
    owner, some = owner[order], some[order]
    first = np.flatnonzero(np.r_[len(some) > 0, (owner[1:] != owner[:-1]) | (some[1:] != some[:-1])])
    times = np.diff(np.r_[first, len(some)]).astype("i4")
    borders = np.searchsorted(owner[first], np.arange(1, len(starts)))
    return np.add.reduceat(log10s, starts).tolist(), np.split(some[first], borders), np.split(times, borders)


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row (doc_id, n_tokens, n_known, train_tokens, base_score, score) per row of `docs`.

    Both tables have doc_id and text; a null text is empty. score: log10 probability of the
    text's words under the model learnt from `training`. base_score: the same by single words
    with additive smoothing. Without training texts both models are uniform.
    """
    counts = cut_lineage(training_counts(training))
    prices = counts.where("gram is not null").select("gram", "n", "log10")
    n_bytes = prices.agg(F.sum("n")).first()[0] or 0
    often = prices.where(F.col("n") >= n_bytes / HEAD_GRAMS).toPandas().sort_values("gram")
    often = Prices(often["gram"].to_numpy("i8"), often["n"].to_numpy("i8"), often["log10"].to_numpy("f8"))
    words = counts.where("word is not null").select("word", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = words.where(F.col("n") >= max(total / HEAD_SHARE, 1)).toPandas()
    room = total + SMOOTHING * (kinds + 1)
    log10s = np.log10((head["n"].to_numpy("f8") + SMOOTHING) / room).tolist()
    lent = docs.sparkSession.sparkContext.broadcast((often, dict(zip(map(bytes, head["word"]), log10s))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often, head = lent.value
        def texts(batch: pd.DataFrame, rows: list[tuple]) -> Iterator[bytes]:
            for text in batch["text"]:
                said = normalised(text)
                rare = Counter(w for w in said if w not in head)
                if b"" not in head:
                    rare[b""] += 1
                known = [head[w] for w in said if w in head] + [head.get(b"", 0.0)]
                rows.append((len(said) + 1, len(said) + 1 - rare.total(), sum(known),
                             [{"word": w, "n": n} for w, n in rare.items()]))
                yield b" ".join(said)

        for batch in chain.from_iterable(map(row_groups, batches)):
            rows = []
            scores, absent, times = priced_block(list(texts(batch, rows)), often)
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(
                rows, batch.index, columns=["n_tokens", "n_known", "base_score", "rare"])],
                axis=1).assign(score=scores, grams=absent, times=times)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = cut_lineage(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, "
                          "rare array<struct<word:binary,n:long>>, score double, grams array<long>, times array<int>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.inline("rare").alias("word", "times")).join(words, "word", "left")
            .groupBy("row").agg(
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / room)).alias("rare_score")))
    absent = scored.select("row", F.inline(F.arrays_zip("grams", "times")).alias("gram", "times"))
    unseen = absent.select("gram").distinct().join(prices, "gram", "left_anti")
    priced = prices.select("gram", "log10").unionByName(unseen_prices(unseen, prices))
    absent = (absent.join(priced, "gram").groupBy("row")
              .agg(F.sum(F.col("times") * F.col("log10")).alias("absent_score")))
    return scored.join(rare, "row", "left").join(absent, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("absent_score", F.lit(0.0))).alias("score"))


def held_out_scores(docs: DataFrame, folds: int = 10) -> DataFrame:
    """All documents scored by what the others teach: one fold by the hash of doc_id is held out.

    held_out marks the fold that the models did not see. A null doc_id is held out.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))
    keyed = docs.select(F.struct("doc_id", (fold == 0).alias("held_out")).alias("doc_id"), "text")
    scores = score_documents(keyed, docs.where(fold != 0))
    return scores.select("doc_id.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
