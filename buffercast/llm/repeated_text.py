"""Passages that occur more than once in a corpus, removed byte by byte.

Every window of `window` bytes is filed under one of the short strings in it: the one with the
smallest hash. Equal windows so meet under the same string, and neighbouring windows mostly
share it, so they travel together as one segment. Segments whose string occurs once are done.
The others are compared through a Burrows-Wheeler transform: starting from short strings, a
breadth-first search extends them backwards by one byte at a time and thereby finds the lengths
of common prefixes of neighbouring suffixes in increasing order. It stops at the window length;
suffixes that nothing has told apart by then begin with the same window.

Equal segments are compared once, with their number. A string with very many different segments
around it (the edge of a passage that half of the corpus quotes) would be too much for one task;
its windows are instead counted one by one, by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buffercast.llm.shared import cut_lineage

WINDOW = 400
# Length of the strings that segments are filed under, as a share of the window: longer ones bring
# fewer different segments together, shorter ones make fewer segments.
GRAM_SHARE = 1 / 3
PACKED = 7
# Length of the strings that the backward search starts from, at most.
FIRST_LENGTH = 60
# Different segments of one string that are compared in one task.
MAX_SEGMENTS = 4000
COMPARED_BYTES = 1_000_000
# So many of the most frequent keys of a join are each spread over SPREAD tasks.
FREQUENT = 1000
SPREAD = 64


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every string of `size` bytes, from those of half the length."""
    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
        return mixed ^ (mixed >> np.uint64(29))

    power, length, out, done = data.astype("u8") + np.uint64(1), 1, None, 0
    while size:
        if size & 1:
            n = len(data) - done - length + 1
            out = power[done:done + n] if out is None else join(out[:n], power[done:done + n])
            done += length
        size >>= 1
        if size:
            power, length = join(power[:-length], power[length:]), 2 * length
    return out


def segments(data: bytes, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each segment, and the hash of its string."""
    hashes = gram_hashes(np.frombuffer(data, "u1"), gram)
    place = np.uint64((1 << 31) - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype="u8")
    width, want = 1, window - gram + 1
    while 2 * width <= want:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if want > width:
        least = np.minimum(least[:width - want], least[want - width:])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return first, np.r_[first[1:], len(least)] - 1, hashes[(least[first] & place).astype("i8")].view("i8")


def repeated_windows(texts: list[bytes], window: int) -> np.ndarray:
    """For every byte of the texts, each followed by one mark: does a window that starts there,
    and lies in one text, start elsewhere too?"""
    text = np.frombuffer(b"\0".join(texts) + b"\0", "u1").astype("i8") + 1
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    text[ends] = 0
    n = len(text)
    padded = np.r_[text, np.zeros(PACKED, "i8")]
    rank = np.zeros(n, "i8")
    for i in range(PACKED):
        rank = (rank << 9) | padded[i:i + n]
    # Suffixes in order: ranks for twice the length come from pairs of ranks, and only those
    # that still share a rank are sorted again.
    order = np.argsort(rank)
    differs = np.r_[True, np.diff(rank[order]) != 0]
    shared = np.arange(n)
    depth = reached = PACKED
    rank[order] = np.maximum.accumulate(np.where(differs, shared, 0))
    known = np.r_[np.flatnonzero(differs), n]
    while depth < window:
        shared = np.flatnonzero(~(differs & np.r_[differs[1:], True]))
        if not len(shared):
            break
        some = order[shared]
        behind = some + depth
        pairs = rank[some] * (n + 1) + np.where(behind < n, rank[np.minimum(behind, n - 1)] + 1, 0)
        by_pair = np.argsort(pairs)
        some, pairs = some[by_pair], pairs[by_pair]
        new = np.r_[True, pairs[1:] != pairs[:-1]]
        order[shared], differs[shared] = some, new
        rank[some] = shared[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        depth *= 2
        if depth <= min(FIRST_LENGTH, window):
            known, reached = np.r_[np.flatnonzero(differs), n], depth
    before = text[order - 1]
    to = np.empty(n, "i8")
    to[np.argsort(before, kind="stable")] = np.arange(n)
    starts_with = text[order]
    # told[i]: suffixes i-1 and i are known to differ within the length reached so far.
    told = np.zeros(n + 1, bool)
    told[known] = True
    left, right = known[:-1], known[1:]
    for _ in range(reached, window):
        if not len(left):
            break
        sizes = right - left
        owner = np.repeat(np.arange(len(left)), sizes)
        row = np.arange(len(owner)) + np.repeat(left - np.cumsum(sizes) + sizes, sizes)
        longer = to[row]
        by_place = np.argsort(longer)
        longer, owner = longer[by_place], owner[by_place]
        letter = starts_with[longer]
        last = np.flatnonzero(np.r_[(owner[1:] != owner[:-1]) | (letter[1:] != letter[:-1])
                                    | (longer[1:] != longer[:-1] + 1), True])
        left, right = longer[np.r_[0, last[:-1] + 1]], longer[last] + 1
        new = ~told[right]
        left, right = left[new], right[new]
        told[right] = True
    found = np.zeros(n, bool)
    found[order] = ~told[:-1] | ~told[1:]
    room = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(n)
    return found & (room >= window)


def runs(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of true flags as first and last position."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype("i1")))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def text_key(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("text_key")


def join_spread(rows: DataFrame, keyed: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """`rows` joined with the one row of `keyed` per key; frequent keys are dealt over many tasks.

    `frequent` has the FREQUENT keys with the most rows. Any other has less than a thousandth of
    all rows, so that no task gets a large part of them.
    """
    frequent = F.broadcast(frequent.select(key, F.lit(True).alias("is_frequent")))
    dealt = F.when(F.col("is_frequent"), F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))).otherwise(0)
    copies = F.when(F.col("is_frequent"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left = rows.join(frequent, key, "left").select(*rows.columns, dealt.cast("int").alias("part"))
    right = keyed.join(frequent, key, "left").select(*keyed.columns, F.explode(copies).alias("part"))
    return left.join(right, [key, "part"]).drop("part")


def repeated_spans(docs: DataFrame, text: str = "text", window: int = WINDOW, gram: int | None = None,
                   max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """Rows (text_key, spans) of the texts with repeated windows: window starts (first, last)."""
    gram = gram or max(1, int(window * GRAM_SHARE))
    texts = docs.select(text_key(text), F.col(text).alias("text")).where(F.octet_length("text") >= window)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, contents = [], []
            for said in batch["text"]:
                data = said.encode()
                first, last, strings = segments(data, window, gram)
                found.append((first, last, strings))
                contents += [xxhash.xxh3_128_digest(data[a:b + window])
                             for a, b in zip(first.tolist(), last.tolist())]
            if found:
                first, last, strings = map(np.concatenate, zip(*found))
                keys = np.repeat(batch["text_key"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame({"string": strings, "text_key": keys, "start": first,
                                    "size": last - first + window, "content": contents})

    cut_texts = texts.mapInPandas(cut, "string long, text_key binary, start int, size int, content binary")
    again = cut_lineage(cut_texts.groupBy("string").count().where("count > 1"))
    common = again.orderBy(F.desc("count")).limit(FREQUENT)
    shared = cut_lineage(join_spread(cut_texts, again.select("string"), "string", common))
    contents = shared.groupBy("string", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "size")).alias("at"))
    kinds = contents.groupBy("string").agg(F.count("*").alias("kinds"))
    contents = cut_lineage(join_spread(contents, kinds, "string", common))

    def with_data(some: DataFrame) -> DataFrame:
        """The bytes of segments, cut from one of the texts that have them."""
        wanted = some.groupBy("at.text_key").agg(
            F.collect_list(F.struct("string", "content", "n", "kinds", "at.start", "at.size")).alias("wanted"))
        once = texts.join(wanted.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])

        def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for said, some in zip(batch["text"], batch["wanted"]):
                    data = said.encode()
                    rows += [(w["string"], w["content"], w["n"], w["kinds"],
                              data[w["start"]:w["start"] + w["size"]]) for w in some]
                yield pd.DataFrame(rows, columns=["string", "content", "n", "kinds", "data"])

        return once.join(wanted, "text_key").select("text", "wanted").mapInPandas(
            slices, "string long, content binary, n long, kinds long, data binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            reach = np.cumsum(rows["data"].map(len).to_numpy())
            strings = rows["string"].to_numpy()
            at, done = 0, 0
            for border in np.flatnonzero(strings[1:] != strings[:-1]).tolist():
                if reach[border] - done >= COMPARED_BYTES:
                    yield repeats(rows.iloc[at:border + 1])
                    at, done = border + 1, reach[border]
            rest = rows.iloc[at:]
        if rest is not None and len(rest):
            yield repeats(rest)

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(rows["data"].tolist(), window)
        sizes = rows["data"].map(len).to_numpy() + 1
        return pd.DataFrame({"content": rows["content"], "found": [
            runs(found[e - s:e - window] | (n > 1)) for s, e, n in zip(sizes, np.cumsum(sizes), rows["n"])]})

    spans = "array<struct<first:int,last:int>>"
    data = with_data(contents.where("kinds > 1"))
    crowded = F.col("kinds") > max_segments
    some_crowded = not contents.where(crowded).isEmpty()
    if some_crowded:
        data = cut_lineage(data)
    found = (data.where(~crowded).repartition("string").sortWithinPartitions("string")
             .mapInPandas(compare, f"content binary, found {spans}"))
    if some_crowded:
        found = found.unionByName(count_windows(data.where(crowded), window))
    same = contents.where("kinds = 1").select("content", F.array(F.struct(
        F.lit(0).alias("first"), (F.col("at.size") - window).alias("last"))).alias("found"))
    found = found.unionByName(same).where(F.size("found") > 0)
    copied = contents.orderBy(F.desc("n")).limit(FREQUENT)
    return (join_spread(shared.drop("string"), found, "content", copied).groupBy("text_key")
            .agg(F.flatten(F.collect_set(F.transform("found", lambda f: F.struct(
                (F.col("start") + f["first"]).alias("first"), (F.col("start") + f["last"]).alias("last")))))
                .alias("spans")))


def count_windows(rows: DataFrame, window: int) -> DataFrame:
    """Repeated windows of segments (content, n, data), each window counted by its digest."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, n, data in zip(batch["content"], batch["n"], batch["data"]):
                places = range(len(data) - window + 1)
                yield pd.DataFrame({"content": content, "n": n, "place": places, "digest": [
                    xxhash.xxh3_128_digest(data[p:p + window]) for p in places]})

    each = rows.select("content", "n", "data").repartition("content").mapInPandas(
        digests, "content binary, n long, place int, digest binary")
    twice = each.groupBy("digest").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("digest")
    return (each.join(twice, "digest").groupBy("content").agg(F.collect_list(F.struct(
        F.col("place").alias("first"), F.col("place").alias("last"))).alias("found")))


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """`docs` with `text` less its repeated bytes, and the column `removed` about it.

    A byte goes if it lies in a string of `window` bytes that also starts anywhere else in the
    corpus, in the same text or another; copies of a text so lose it all. removed: n_bytes,
    n_removed, n_spans and kept (the bytes left). A cut may split a character: `text` loses what
    is left of it, and nothing else. A null text is empty in `removed` and stays null.
    """
    def take_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for said, spans in zip(batch["text"], batch["spans"]):
                data, parts, at, removed, n = said.encode(), [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in (spans if spans is not None else [])):
                    if first > at or not n:
                        parts.append(data[at:first])
                        removed, n, at = removed, n + 1, first
                    removed += max(0, last + window - at)
                    at = max(at, last + window)
                parts.append(data[at:])
                # Each part on its own: the halves of two characters could make up a third.
                whole = "".join(part.decode(errors="ignore") for part in parts) if n else None
                rows.append((len(data), removed, n, b"".join(parts), whole))
            yield pd.concat([batch[["row"]], pd.DataFrame(
                rows, batch.index, columns=["n_bytes", "n_removed", "n_spans", "kept", "whole"])], axis=1)

    others = F.struct(*[c for c in docs.columns if c != text], F.col(text).isNull().alias("no_text"))
    schema = docs.select(others.alias("row")).schema["row"].dataType.simpleString()
    joined = (docs.select(others.alias("row"), F.coalesce(text, F.lit("")).alias("text"), text_key(text))
              .join(repeated_spans(docs, text, window), "text_key", "left").select("row", "text", "spans"))
    done = joined.mapInPandas(take_out, f"row {schema}, n_bytes long, n_removed long, n_spans long, "
                                        "kept binary, whole string")
    said = F.when(~F.col("row.no_text"), F.coalesce("whole", F.col("kept").cast("string")))
    return done.select(*[said.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns],
                       F.struct("n_bytes", "n_removed", "n_spans", "kept").alias("removed"))


def without_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """`docs` with `text` less its repeated bytes, and no further column."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    return (remove_repeats(docs.toDF(*names), names[docs.columns.index(text)], window)
            .drop("removed").toDF(*docs.columns))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many of them are repeated, in how many runs, and what is left."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "removed.n_bytes", "removed.n_removed", "removed.n_spans",
        F.sha2("removed.kept", 256).alias("kept_sha256"))
