"""Exact histogram of encoded lengths, and what every context limit would cost or cut."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buffercast.llm.byte_bpe import encoding
from buffercast.llm.shared import cut_lineage

# Lengths per bucket of the two-level sums.
BUCKET = 256


def encoded_lengths(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """One row (n_tokens) per document; a null text counts as empty."""
    lent = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(lent.value)
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(encoder.encode_ordinary(t)) for t in batch["text"]]})

    return docs.select(F.coalesce(text, F.lit("")).alias("text")).mapInPandas(run, "n_tokens long")


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with sums that answer for a limit of that length.

    n_docs: documents of this length. n_at_least, tokens_at_least: documents this long or
    longer, and their tokens. tokens_kept: tokens left if every document is truncated to
    this length. share_at_most: share of documents this long or shorter, so the first row
    with share_at_most >= q holds the q-quantile. Null lengths are ignored; no rows give
    no rows.

    Sums run over the histogram, not over documents, in two levels: within buckets of
    lengths, then over the few bucket totals.
    """
    counts = (cut_lineage(lengths.where(F.col(column).isNotNull())
                          .groupBy(F.col(column).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs")))
              .withColumn("bucket", F.floor(F.col("n_tokens") / BUCKET)))
    longer = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counts.groupBy("bucket").agg(F.sum("n_docs").alias("d"),
                                            F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
               .select("bucket", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_above"),
                       F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"),
                       F.sum("d").over(Window.partitionBy()).alias("all_docs"),
                       F.sum("t").over(Window.partitionBy()).alias("all_tokens")))
    within = Window.partitionBy("bucket").orderBy(F.desc("n_tokens"))
    return (counts.join(buckets, "bucket")
            .withColumn("n_at_least", F.col("docs_above") + F.sum("n_docs").over(within))
            .withColumn("tokens_at_least", F.col("tokens_above")
                        + F.sum(F.col("n_docs") * F.col("n_tokens")).over(within))
            .select("n_tokens", "n_docs", "n_at_least", "tokens_at_least",
                    (F.col("all_tokens") - F.col("tokens_at_least")
                     + F.col("n_at_least") * F.col("n_tokens")).alias("tokens_kept"),
                    (1 - (F.col("n_at_least") - F.col("n_docs")) / F.col("all_docs")).alias("share_at_most")))
