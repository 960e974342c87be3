"""Runs of words that repeat with a fixed period, as menus, tables and stuck generators leave them.

Texts are cut into blocks of 2, 4, 8, ... words. Where a block of b words occurs again within the
next b words, its occurrences form a progression, whose step is the smallest period around it. The
next occurrence is asked of a wavelet matrix over the suffix array of many texts at once: equal blocks
begin neighbouring suffixes, and the matrix finds the smallest position beyond a given one among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
# Shortest blocks asked for: periods of up to so many words have them in common.
FIRST_BLOCK = 4
# Words of the texts that share a suffix array.
BLOCK_WORDS = 200_000

FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class WaveletMatrix:
    """Finds the smallest value from some value on within a range of an array of numbers."""

    def __init__(self, values: np.ndarray) -> None:
        self.zeros = []
        for bit in reversed(range(int(values.max()).bit_length())):
            ones = (values >> bit) & 1 == 1
            self.zeros.append((bit, np.r_[0, np.cumsum(~ones)].astype("i4")))
            values = np.r_[values[~ones], values[ones]]

    def successors(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value >= `least` at places low to high (excluded); -1 where there is none."""
        smaller = np.zeros(len(low), "i8")
        left, right = low, high
        for bit, zeros in self.zeros:
            to_left, to_right = zeros[left], zeros[right]
            one = (least >> bit) & 1 == 1
            smaller += np.where(one, to_right - to_left, 0)
            left = np.where(one, zeros[-1] + left - to_left, to_left)
            right = np.where(one, zeros[-1] + right - to_right, to_right)
        found = np.flatnonzero(smaller < high - low)
        left, right, nth = low[found], high[found], smaller[found]
        value = np.zeros(len(found), "i8")
        for bit, zeros in self.zeros:
            to_left, to_right = zeros[left], zeros[right]
            one = nth >= to_right - to_left
            nth = nth - np.where(one, to_right - to_left, 0)
            value |= one.astype("i8") << bit
            left = np.where(one, zeros[-1] + left - to_left, to_left)
            right = np.where(one, zeros[-1] + right - to_right, to_right)
        out = np.full(len(low), -1)
        out[found] = value
        return out


def repeated_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of `words`, as far as blocks need it sorted, and the blocks that occur twice.

    For each block size: the starts, half a block apart, and which part of the suffix array has
    the suffixes that begin with that block.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = words[order]
    differs = np.r_[True, rank[1:] != rank[:-1]]
    rank = np.empty(n, "i8")
    rank[order] = np.maximum.accumulate(np.where(differs, np.arange(n), 0))
    blocks, size = [], 1
    while size < max(FIRST_BLOCK, longest // MIN_PERIODS):
        shared = np.flatnonzero(~(differs & np.r_[differs[1:], True]))
        if not len(shared):
            break
        some = order[shared]
        # Every text ends with a word of its own, so a suffix in a shared group goes on.
        pairs = rank[some] * n + rank[np.minimum(some + size, n - 1)]
        by_pair = np.argsort(pairs)
        some, pairs = some[by_pair], pairs[by_pair]
        new = np.r_[True, pairs[1:] != pairs[:-1]]
        order[shared], differs[shared] = some, new
        rank[some] = shared[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        size *= 2
        if size >= FIRST_BLOCK:
            borders = np.r_[np.flatnonzero(differs), n]
            starts = np.arange(0, n, size // 2)
            low = rank[starts]
            high = borders[np.searchsorted(borders, low, side="right")]
            twice = high - low > 1
            blocks.append((size, starts[twice], low[twice], high[twice]))
    return order, blocks


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in `words`: numbers, with one of its own after each text.

    `longest` is the length of the longest text.
    """
    order, blocks = repeated_blocks(words, longest)
    found = [np.zeros((3, 0), "i8")]
    if any(len(starts) for _, starts, _, _ in blocks):
        matrix = WaveletMatrix(order)
        for size, starts, low, high in blocks:
            period = matrix.successors(low, high, starts + 1) - starts
            near = (period <= size) & (period > (size // 2 if size > FIRST_BLOCK else 0))
            found.append(extended(words, starts[near], period[near], size))
    start, length, period = np.concatenate(found, axis=1)
    by_place = np.lexsort((period, start))
    return start[by_place], length[by_place], period[by_place]


def extended(words: np.ndarray, start: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Runs around blocks that occur again one period later: start, length, period."""
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Neighbouring blocks of one run are merged. What is left of it at both ends is under half a block.
    first = np.r_[True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size)][:len(start)]
    last = np.r_[first[1:], True][:len(start)]
    start, end, period = start[first], start[last] + size + period[last], period[first]
    least = np.maximum(MIN_WORDS, MIN_PERIODS * period)
    long_enough = end - start + size >= least
    start, end, period, least = (x[long_enough] for x in (start, end, period, least))
    steps = np.arange(size // 2)

    def same(at: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many steps both places go on alike."""
        inside = (np.minimum(at, other) >= 0) & (np.maximum(at, other) < len(words))
        alike = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, other, 0)])
        return np.logical_and.accumulate(alike, axis=1).sum(1)

    before, behind = start[:, None] - 1 - steps, end[:, None] + steps
    start = start - same(before, before + period[:, None])
    end = end + same(behind, behind - period[:, None])
    whole = end - start >= least
    return np.stack([start, end - start, period])[:, whole]


def searched(texts: list[bytes]) -> Iterator[tuple[list[dict[str, int]], str]]:
    """The runs of each text, and its words without what the runs repeat."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in split]) - 1
    words = np.empty(ends[-1] + 1, "i8")
    words[np.delete(np.arange(len(words)), ends)] = [numbers.setdefault(w, len(numbers)) for some in split for w in some]
    words[ends] = len(numbers) + np.arange(len(ends))
    start, length, period = find_runs(words, max(map(len, split)))
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change) > 0
    owner = np.searchsorted(ends, start)
    begins = np.r_[0, ends[:-1] + 1]
    borders = np.searchsorted(owner, np.arange(len(split) + 1))
    for i, some in enumerate(split):
        runs = slice(borders[i], borders[i + 1])
        if borders[i] == borders[i + 1]:
            yield [], b" ".join(some).decode()
            continue
        keep = ~dropped[begins[i]:ends[i]]
        yield ([{"start": s, "length": n, "period": p} for s, n, p in zip(
            (start[runs] - begins[i]).tolist(), length[runs].tolist(), period[runs].tolist())],
            b" ".join([w for w, k in zip(some, keep.tolist()) if k]).decode())


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the column `periodic`: the runs of `text` and the text collapsed.

    A run is a longest possible stretch of words that repeats with its smallest period at least four
    times and has six words or more: start (a word's number, from 0), length and period, by start
    and period. `collapsed` has the words joined by single spaces, of each run the first period only.
    Null, empty and blank texts have no runs and collapse to an empty text. Copies of a text
    are searched once a batch. A column `periodic` of `docs` is replaced.
    """

    @F.pandas_udf(FOUND)
    def search(said: pd.Series) -> pd.DataFrame:
        codes, different = pd.factorize(said)
        found: list[tuple] = []
        held, size = [], 0
        for i, one in enumerate(different):
            held.append(one.encode())
            size += len(held[-1]) // 6
            if size >= BLOCK_WORDS or i == len(different) - 1:
                found += searched(held)
                held, size = [], 0
        return pd.DataFrame([found[c] for c in codes], columns=["runs", "collapsed"])

    return docs.withColumn("periodic", search(F.coalesce(text, F.lit(""))))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    exponent_milli: how often the longest run repeats its period, in thousandths. Of runs equally
    long it is the first, then that with the shortest period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("periodic.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("periodic.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (with_runs(docs.select("doc_id", "text"))
            .select("doc_id", F.size("periodic.runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
