"""How each source of a language differs in its words from the language's other sources.

Each task folds whole documents into stripes: for every term, the number of documents that have it
and its count in every source. Stripes leave the task when they have grown large, and are merged by
term. A merged stripe holds all that one term adds to the difference of any two sources, so nothing
but sums and the largest differences leave it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.functions.broadcast import MAX_BROADCAST_ROWS
from buffercast.llm.shared import cut_lineage

# Terms are runs of letters: all ASCII but A-Z and a-z parts them, and A-Z become a-z.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
SMOOTHING = 5
# A task passes its stripes on beyond this many counts or bytes of text.
HELD_COUNTS = 1_000_000
HELD_BYTES = 256_000_000
ROWS = 20_000

STRIPES = "lang string, term string, counts array<struct<source:string,n:long>>"

# What source_divergence returns for documents, with its default limits.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce(sum(n), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(n, 0) + 5)) // (total + 5 * v)::HUGEINT AS p
  FROM groups JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)),
whole AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 5)::HUGEINT)
         // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q
  FROM shares GROUP BY lang, term),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q)::BIGINT AS value
  FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 50
"""


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (text, lang, source) as stripes (lang, term, counts).

    Within `counts`, the entry without a source counts the documents that have the term. A stripe
    without a term counts the documents of each source.
    """
    stripes: dict[str, tuple[Counter, dict[str, Counter]]] = {}
    held = size = 0
    for batch in batches:
        for text, lang, source in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.encode().translate(FOLDED).split()
            documents, sources = stripes.setdefault(lang, (Counter(), {}))
            said = sources.setdefault(source, Counter())
            before = len(documents) + len(said)
            documents.update(set(words))
            said.update(words)
            said[None] += 1
            held += len(documents) + len(said) - before
            size += len(text)
            if held >= HELD_COUNTS or size >= HELD_BYTES:
                yield from stripe_rows(stripes)
                stripes, held, size = {}, 0, 0
    yield from stripe_rows(stripes)


def stripe_rows(stripes: dict[str, tuple[Counter, dict[str, Counter]]]) -> Iterator[pa.RecordBatch]:
    for lang, (documents, sources) in stripes.items():
        place = {term: i for i, term in enumerate([None, *documents])}
        columns = [(None, documents), *sources.items()]
        at = np.concatenate([np.fromiter(map(place.__getitem__, c), "i8", len(c)) for _, c in columns])
        n = np.concatenate([np.fromiter(c.values(), "i8", len(c)) for _, c in columns])
        owner = np.repeat(np.arange(len(columns)), [len(c) for _, c in columns])
        order = np.argsort(at, kind="stable")
        names = pa.array([name for name, _ in columns], pa.string())
        counts = pa.StructArray.from_arrays([names.take(pa.array(owner[order])), pa.array(n[order])], ["source", "n"])
        ends = np.r_[0, np.cumsum(np.bincount(at, minlength=len(place)))]
        yield from pa.table({
            "lang": pa.array([lang] * len(place), pa.string()),
            "term": pa.array(list(place), pa.binary()).cast(pa.string()),
            "counts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counts),
        }).to_batches(max_chunksize=ROWS)


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """floor(10^9 * count / total) for count <= total, digit by digit so that nothing overflows."""
    share = np.zeros(np.broadcast(count, total).shape, "i8")
    for _ in range(3):
        digits, count = np.divmod(count * 1000, total)
        share = share * 1000 + digits
    return share


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) from documents (text, lang, source).

    Each language keeps the terms that at least `min_docs` of its documents have. A source's
    smoothed share of a term is counted in billionths. Part `pair` compares a source with each
    other source (item) of the language: value sums the differences of their shares over all
    kept terms. Part `term` lists the `top` terms (item) that a source uses more than the
    language as a whole does, with the difference. Ranks go by value, then item.

    Null text, lang and source count as empty; repeated rows count each time. A source without
    kept terms is compared all the same; in a language without any, all pairs differ by 0. An
    empty table gives no rows. Memory grows with the sources of one language, not with their texts.
    """
    whole = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    n_docs = F.max(F.when(F.col("source").isNull(), F.col("n")))
    counts = F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n")))
    merged = cut_lineage(
        whole.mapInArrow(fold, STRIPES).repartition("lang", "term").select("lang", "term", F.inline("counts"))
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
        .groupBy("lang", "term").agg(n_docs.alias("n_docs"), counts.alias("counts"))
        .where(F.col("term").isNull() | (F.col("n_docs") >= min_docs)).drop("n_docs"))
    kept = merged.where("term is not null")
    each = merged.select("lang", "term", F.inline("counts"))
    totals = each.groupBy("lang", "source").agg(
        F.sum(F.when(F.col("term").isNotNull(), F.col("n")).otherwise(0)).alias("n"))
    sizes = merged.groupBy("lang").agg(F.count("term").alias("n_terms"))
    languages = cut_lineage(totals.groupBy("lang").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
                            .join(sizes, "lang"))
    few = languages.agg(F.sum(F.size("sources"))).first()[0] or 0
    stripes = kept.join(F.broadcast(languages) if few <= MAX_BROADCAST_ROWS else languages, "lang")
    # A row without a term for each language: its pairs show up even if it has no terms.
    stripes = stripes.unionByName(languages, allowMissingColumns=True).select(
        "lang", "term", "counts", "sources", "n_terms")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                yield differences(lang, batch.filter(pc.equal(batch["lang"], lang)), top)

    found = stripes.mapInArrow(compare, "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def differences(lang: str, stripes: pa.RecordBatch, top: int) -> pa.RecordBatch:
    """What the terms of one language add to its pairs of sources, and each source's foremost terms."""
    sources = stripes["sources"][0].values
    names, totals = sources.field("source"), sources.field("n").to_numpy()
    n_terms = stripes["n_terms"][0].as_py()
    stripes = stripes.filter(pc.is_valid(stripes["term"]))
    terms, entries = stripes["term"], stripes["counts"].flatten()
    counts = np.zeros((len(terms), len(names)), "i8")
    rows = np.repeat(np.arange(len(terms)), pc.list_value_length(stripes["counts"]).to_numpy(zero_copy_only=False))
    counts[rows, pc.index_in(entries.field("source"), names).to_numpy()] = entries.field("n").to_numpy()

    shares = 1 + billionths(counts + SMOOTHING, totals + SMOOTHING * n_terms)
    usual = 1 + billionths(counts.sum(1) + SMOOTHING, totals.sum() + SMOOTHING * n_terms)
    more = np.where(counts > 0, shares - usual[:, None], 0)
    found = []
    for i in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != i)
        apart = np.abs(shares - shares[:, i:i + 1]).sum(0)[others]
        found.append((i, "pair", names.take(pa.array(others)), apart))
        own = np.flatnonzero(more[:, i] > 0)
        if len(own) > top:
            least = np.partition(more[own, i], -top)[-top]
            own = own[more[own, i] >= least]
        found.append((i, "term", terms.take(pa.array(own)), more[own, i]))
    sizes = [len(items) for _, _, items, _ in found]
    owner = np.repeat([i for i, *_ in found], sizes).astype("i8")
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(owner), pa.string()), names.take(pa.array(owner)),
         pa.array(np.repeat([part for _, part, *_ in found], sizes).astype(object), pa.string()),
         pa.concat_arrays([items for _, _, items, _ in found]), pa.array(np.concatenate([f[3] for f in found]))],
        ["lang", "source", "part", "item", "value"])
