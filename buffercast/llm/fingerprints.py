"""Near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints with few differing bits also have similar bit counts in every segment: the
Manhattan distance between the counts is never more than the number of differing bits. So the
counts of the segments place each fingerprint in a grid, and only fingerprints whose grid
points are close are compared bit by bit. The 64 bits are divided into parts, as many as it
takes for one part to have at most one differing bit; within a part, close points are equal
or differ by one in one coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.llm.components import connected_components
from buffercast.llm.shared import cut_lineage, star_edges

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Bits per segment. Smaller segments tell more fingerprints apart, at more grid points each.
SEGMENT_BITS = 2
# Fingerprints of one grid point that a task holds at once; a fuller point is split in blocks.
BLOCK = 2000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), "int64", len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = min(shingle_words, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                       zip((ends - lengths)[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())], "<u8")
    ones = np.zeros(64, "int64")
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, "int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (key, fingerprint: long with the 64 bits) per row; a null text has no words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], "u8")
            yield pd.DataFrame({"key": batch["key"], "fingerprint": bits.view("i8")})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def grid_points(bits: np.ndarray, part: int, parts: int, segment_bits: int) -> tuple[np.ndarray, ...]:
    """Where fingerprints lie in the grid of one part: own points, and (row, point) one step up.

    Of two points one step apart, one is a step up from the other, so steps down aren't needed.
    """
    low, high = 64 * part // parts, 64 * (part + 1) // parts
    own = np.full(len(bits), part, "u8")
    rows, points, steps = [], [], []
    for at, start in enumerate(range(low, high, segment_bits)):
        width = min(segment_bits, high - start)
        count = np.bitwise_count((bits >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype("u8")
        step = np.uint64(pow(0x9E3779B97F4A7C15, 2 * at + 3, 1 << 64))
        own += count * step
        rows.append(np.flatnonzero(count < width))
        steps.append(np.full(len(rows[-1]), step))
    rows = np.concatenate(rows)
    points = own[rows] + np.concatenate(steps)
    return own, rows, points


def close_pairs(bits: DataFrame, max_bits: int = MAX_BITS, segment_bits: int = SEGMENT_BITS,
                block: int = BLOCK) -> DataFrame:
    """Edges (a, b) that join the distinct fingerprints `bits` (fingerprint) into groups.

    Not every close pair is returned, but each is joined by returned edges. A grid point with
    more than `block` fingerprints is split in blocks, and each block meets every fingerprint
    that visits the point, in a task of its own.
    """
    parts = max_bits // 2 + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy("i8").view("u8")
            for part in range(parts):
                home, rows, visited = grid_points(own, part, parts, segment_bits)
                yield pd.DataFrame({"point": np.concatenate([home, visited]).view("i8"),
                                    "visits": np.repeat([False, True], [len(home), len(rows)]),
                                    "fingerprint": np.concatenate([own, own[rows]]).view("i8")})

    placed = bits.select("fingerprint").mapInPandas(place, "point long, visits boolean, fingerprint long")
    full = cut_lineage(placed.where("not visits").groupBy("point").agg(F.count("*").alias("n"))
                       .where(F.col("n") > block)
                       .select("point", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    own_block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    split = placed.join(full, "point", "left").withColumn("own", own_block)
    residents = split.where("not visits").select("point", F.col("own").alias("block"),
                                                 F.lit(0).alias("role"), "fingerprint")
    # A resident also visits the other blocks of its point, those behind its own.
    visitors = split.select(
        "point", F.explode(F.when(F.col("visits"), F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
                           .when(F.col("own") + 1 < F.col("blocks"),
                                 F.sequence(F.col("own") + 1, F.col("blocks") - 1))).alias("block"),
        F.lit(1).alias("role"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, "u8")
        group = None
        for batch in batches:
            point, block_, role, own = (c.to_numpy() for c in batch.columns)
            own = own.view("u8")
            starts = np.flatnonzero(np.r_[True, (point[1:] != point[:-1]) | (block_[1:] != block_[:-1])])
            sizes = np.diff(np.r_[starts, len(own)])
            left, right = [], []
            # Small groups that lie whole in this batch: every row against the d-th row after it.
            inner = np.ones(len(starts), bool)
            inner[[0, -1]] = False
            small = inner & (sizes <= 64)
            ends = np.repeat(np.where(small, starts + sizes, 0), sizes)
            rows = np.flatnonzero((role == 0) & (ends > np.arange(len(own)) + 1))
            for d in range(1, 64):
                rows = rows[rows + d < ends[rows]]
                if not len(rows):
                    break
                near = rows[np.bitwise_count(own[rows] ^ own[rows + d]) <= max_bits]
                left.append(own[near])
                right.append(own[near + d])
            # The others: residents are held (a block at most), later rows pass by them.
            for at in np.flatnonzero(~small):
                rows = slice(starts[at], starts[at] + sizes[at])
                if group != (point[starts[at]], block_[starts[at]]):
                    group, held = (point[starts[at]], block_[starts[at]]), np.empty(0, "u8")
                before = len(held)
                held = np.concatenate([held, own[rows][role[rows] == 0]])
                for some in np.array_split(own[rows][role[rows] == 1], sizes[at] // 500 + 1):
                    a, b = np.nonzero(np.bitwise_count(some[:, None] ^ held) <= max_bits)
                    for x, y in [star_edges(some[a].view("i8"), held[b].view("i8"))]:
                        left.append(y.view("u8"))
                        right.append(x.view("u8"))
                for k in range(before, len(held), 500):
                    a, b = np.nonzero(np.bitwise_count(held[k:k + 500, None] ^ held) <= max_bits)
                    x, y = star_edges(held[k + a].view("i8"), held[b].view("i8"))
                    left.append(y.view("u8"))
                    right.append(x.view("u8"))
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view("i8")) for x in (left, right)],
                                                 ["a", "b"])

    return (residents.unionByName(visitors).repartition("point", "block")
            .sortWithinPartitions("point", "block", "role").mapInArrow(compare, "a long, b long"))


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (key, fingerprint, component_id) per row of `docs`.

    component_id is the smallest key reachable over fingerprints with `max_bits` or fewer
    differing bits. Texts without words (null, empty, white space) share fingerprint 0 and
    are linked like any other. Null keys take part; they are named only if a group has no other.
    """
    marked = cut_lineage(fingerprints(docs, key, text, shingle_words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min(key).alias("least")))
    found = connected_components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(groups, "component").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint as 16 hexadecimal digits, component_id."""
    return group_by_fingerprint(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of near-duplicates, one with the smallest key."""
    same = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("same_text")
    groups = group_by_fingerprint(docs.select(same, text), "same_text", text)
    kept = groups.where("same_text = component_id").select("same_text").distinct()
    return (docs.select(same, F.struct(*docs.columns).alias("row")).join(kept, "same_text", "left_semi")
            .dropDuplicates(["same_text"]).select("row.*"))
