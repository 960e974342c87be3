"""Near-duplicate vectors found with a product-quantised inverted index.

Vectors lie in lists, one per coarse centroid. What is left after taking the centroid away is
stored as one short code per subspace. A query visits every list that can hold a vector within
reach, estimates distances by looking its codes up in small tables, and computes the exact
cosine only for vectors whose estimate is near enough. Two bounds make this complete, not
approximate: a vector within reach of the query lies on the far side of the border between two
lists by no more than that reach, and an estimate is wrong by no more than the stored length of
what the codes left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.llm.components import connected_components
from buffercast.llm.shared import cut_lineage, star_edges

MIN_COSINE = 0.98
# The index is fitted on so many vectors at most; all vectors are indexed and searched.
SAMPLE = 20_000
MAX_LISTS = 1024
SUBSPACES = 8
CODES = 64
# Vectors of a list that one task holds at once. A longer list is split in blocks.
BLOCK = 2000
QUERIES_AT_ONCE = 128
ROUNDING = 1e-6


@dataclass
class Index:
    """Coarse centroids and the code books of the subspaces, for unit vectors."""

    centroids: np.ndarray
    books: list[np.ndarray]
    parts: list[np.ndarray]

    def lists_in_reach(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own list of each vector, and (row, list) for all lists that may hold close ones."""
        squares = ((vectors ** 2).sum(1)[:, None] - 2 * vectors @ self.centroids.T
                   + (self.centroids ** 2).sum(1))
        own = squares.argmin(1)
        apart = np.sqrt(np.maximum(((self.centroids[own][:, None] - self.centroids) ** 2).sum(2), 1e-12))
        border = (squares - squares[np.arange(len(own)), own][:, None]) / (2 * apart)
        rows, lists = np.nonzero(border <= reach + ROUNDING)
        return own, rows, lists

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes per subspace, and the length of what they leave out."""
        codes = np.empty((len(residuals), len(self.parts)), "u1")
        left = np.zeros(len(residuals))
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            squares = nearest_squares(residuals[:, part], book)
            codes[:, i] = squares.argmin(1)
            left += ((residuals[:, part] - book[codes[:, i]]) ** 2).sum(1)
        return codes, np.sqrt(left)

    def estimates(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded vectors, by one table look-up per subspace."""
        total = np.zeros((len(residuals), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            total += nearest_squares(residuals[:, part], book)[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def nearest_squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)


def k_means(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centres of at most k clusters; starts from rows spread evenly over the sample."""
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)], axis=0)
    for _ in range(rounds):
        nearest = nearest_squares(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        n = np.bincount(nearest, minlength=len(centres))
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


def fit_index(sample: np.ndarray, n_vectors: int) -> Index:
    """Lists grow with the square root of the number of vectors, up to `MAX_LISTS`."""
    centroids = k_means(sample, min(MAX_LISTS, int(n_vectors ** 0.5) // 2 + 1))
    residuals = sample - centroids[nearest_squares(sample, centroids).argmin(1)]
    parts = [p for p in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(p)]
    return Index(centroids, [k_means(residuals[:, part], CODES) for part in parts], parts)


def unit_rows(raw: pd.Series) -> np.ndarray:
    rows = np.stack([np.frombuffer(r, "<f8") for r in raw])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Links between distinct vectors (node, label, raw, copies) with equal labels.

    Returns (node, n_links) with the copies of all linked vectors, and edges (a, b) that join
    the linked ones into groups. Vectors of another length have cosine 0 with all others.
    """
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * min_cosine))
    sizes = vectors.groupBy(F.length("raw").alias("size")).count().collect()
    counts, edges = [], []
    for size, n in sizes:
        same = vectors.where(F.length("raw") == size)
        sample = same.orderBy(F.xxhash64("raw")).limit(SAMPLE).select("raw").toPandas()["raw"]
        lent = spark.sparkContext.broadcast(fit_index(unit_rows(sample), n))
        found = _search(same, lent, reach, min_cosine, block)
        counts.append(found.where("b is null").groupBy("a").agg(F.sum("n").alias("n_links")))
        edges.append(found.where("b is not null").select("a", "b"))
    if not sizes:
        return (vectors.select(F.col("node").alias("a"), F.lit(0).cast("long").alias("n_links")),
                vectors.select(F.col("node").alias("a"), F.col("node").alias("b")))
    for more, other in zip(counts[1:], edges[1:]):
        counts[0], edges[0] = counts[0].unionByName(more), edges[0].unionByName(other)
    return counts[0], edges[0]


def _search(vectors: DataFrame, lent, reach: float, min_cosine: float, block: int) -> DataFrame:
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.iloc[at:at + 200]
                own, rows, lists = lent.value.lists_in_reach(unit_rows(batch["raw"]), reach)
                yield batch.iloc[rows].assign(list=lists, home=own[rows] == lists)

    placed = cut_lineage(vectors.mapInPandas(
        place, "node long, label string, raw binary, copies long, list int, home boolean"))
    blocks = (placed.where("home").groupBy("label", "list")
              .agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    split = placed.join(blocks, ["label", "list"])
    stored = split.where("home").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    asked = split.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = stored.withColumn("role", F.lit(0)).unionByName(asked.withColumn("role", F.lit(1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, group, held = lent.value, None, []
        for batch in batches:
            for key, rows in batch.groupby(["label", "list", "block"], sort=False):
                if key != group:
                    group, held, coded = key, [], None
                if len(new := rows[rows["role"] == 0]):
                    held.append(new)
                if not held or not len(queries := rows[rows["role"] == 1]):
                    continue
                if coded is None:
                    kept = pd.concat(held)
                    units, nodes = unit_rows(kept["raw"]), kept["node"].to_numpy()
                    copies = kept["copies"].to_numpy()
                    coded = index.encode(units - index.centroids[key[1]])
                for at in range(0, len(queries), QUERIES_AT_ONCE):
                    some = queries.iloc[at:at + QUERIES_AT_ONCE]
                    asked, names = unit_rows(some["raw"]), some["node"].to_numpy()
                    near = index.estimates(asked - index.centroids[key[1]], coded[0])
                    q, v = np.nonzero(near <= reach + coded[1] + ROUNDING)
                    close = (np.einsum("ij,ij->i", asked[q], units[v]) >= min_cosine) & (names[q] != nodes[v])
                    q, v = q[close], v[close]
                    if len(q):
                        n = np.bincount(q, copies[v], len(some)).astype("i8")
                        a, b = star_edges(names[q], nodes[v])
                        yield pd.DataFrame({"a": np.r_[names[n > 0], a], "n": np.r_[n[n > 0], 0 * a],
                                            "b": pd.array([None] * int((n > 0).sum()) + b.tolist(), "Int64")})

    return cut_lineage(
        both.select("label", "list", "block", "role", "node", "raw", "copies")
        .repartition("label", "list", "block").sortWithinPartitions("label", "list", "block", "role")
        .mapInPandas(search, "a long, n long, b long"))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of `vectors` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine, in double precision, is
    `min_cosine` or more. Vectors without a label, and those that are null, empty, zero or hold
    a null or non-finite number, have no links. Equal vectors are searched once and counted
    often. component_id is the smallest vec_id of the group, kept marks that row.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = []
            for vector in batch["embedding"]:
                row = np.array([] if vector is None else vector, "<f8")
                usable = len(row) and np.isfinite(row).all() and row.any()
                raw.append((row + 0.0).tobytes() if usable else None)
            yield batch[["vec_id", "label"]].assign(raw=raw)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = (vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
            .mapInPandas(pack, f"vec_id {kind}, label string, raw binary"))
    usable = rows.where("raw is not null and label is not null")
    distinct = cut_lineage(usable.groupBy("label", "raw")
                           .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                           .withColumn("node", F.monotonically_increasing_id()))
    counts, edges = close_vectors(distinct.select("node", "label", "raw", "copies"), min_cosine)
    named = (distinct.join(connected_components(edges), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    about = (named.join(least, "component").join(counts.withColumnRenamed("a", "node"), "node", "left")
             .select("label", "raw", "component_id",
                     (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")))
    return (rows.join(about, ["label", "raw"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
