"""Byte-level byte-pair encoding of whole texts, and decoding.

A text longer than one chunk is cut into chunks that overlap. Each chunk is split into
pre-tokens on its own, in parallel. A chunk starts at an arbitrary character, so its
first pre-tokens may be wrong; but the split pattern has no memory, so from the first
boundary that it shares with the chunk before it, both agree for good. There the
chunks are stitched, and the pieces between the stitches are encoded.
"""

from __future__ import annotations

import base64
import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The split pattern that the public byte-level vocabularies were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
# A pre-token that ends this close to a cut may go on behind it ("'re").
CUT_MARGIN = 3


def read_ranks(path: str) -> bytes:
    """The vocabulary file as rank lines ("base64 rank"), read where the job is started.

    Takes a rank file as it is, and a `tokenizers` JSON file by its vocabulary, whose
    ids are in the order of the merges.
    """
    with open(path, "rb") as file:
        data = file.read()
    if not path.endswith(".json"):
        return data
    model = json.loads(data)
    special = {token["content"] for token in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    return b"\n".join(base64.b64encode(bytes(letters[c] for c in token)) + b" %d" % rank
                      for token, rank in model["model"]["vocab"].items() if token not in special)


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for rank lines, built once in each Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of one text as little-endian unsigned 32-bit numbers."""
    return np.array(encoder.encode_ordinary(text), "<u4")


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row (key, ids) per row of `docs`; ids: binary, 4 little-endian bytes per token.

    A null text counts as empty and has no tokens. Repeated rows and null keys are kept,
    other columns are not read.
    """
    lent = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(lent.value)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"],
                                "ids": [encode_ids(encoder, t).tobytes() for t in batch["text"]]})

    kind = rows.schema["key"].dataType.simpleString()
    short = rows.where(F.length("text") <= chunk_chars).mapInPandas(whole, f"key {kind}, ids binary")
    long = rows.where(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id())
    pieces = stitched_pieces(long, chunk_chars, overlap_chars)

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(lent.value)
        for batch in batches:
            batch["ids"] = [encode_ids(encoder, "".join(p["part"] for p in parts)).tobytes()
                            for parts in batch["parts"]]
            yield batch[["key", "row", "piece", "ids"]]

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"],
                                "ids": [b"".join(p["ids"] for p in pieces) for pieces in batch["pieces"]]})

    encoded = (pieces.mapInPandas(encode_pieces, f"key {kind}, row long, piece int, ids binary")
               .groupBy("row").agg(F.first("key").alias("key"),
                                   F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
               .select("key", "pieces").mapInPandas(join_ids, f"key {kind}, ids binary"))
    return short.unionByName(encoded).withColumnRenamed("key", key)


def stitched_pieces(rows: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Texts of (row, key, text) cut at true pre-token boundaries: (row, key, piece, parts).

    Where two chunks share no boundary in their overlap, as in one endless word, the later
    chunk joins the piece before it: its text is one more of that piece's `parts`.
    """
    kind = rows.schema["key"].dataType.simpleString()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, key, text in zip(batch["row"], batch["key"], batch["text"]):
                starts = range(0, len(text), chunk_chars)
                yield pd.DataFrame({"row": row, "key": key, "i": range(len(starts)), "start": starts,
                                    "last": [s == starts[-1] for s in starts],
                                    "text": [text[s:s + chunk_chars + overlap_chars] for s in starts]})

    def pre_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text in batch["text"]:
                starts = np.array([m.start() for m in pattern.finditer(text)])
                heads.append(starts[starts < overlap_chars])
                sure = starts[(starts >= chunk_chars) & (starts <= len(text) - CUT_MARGIN)]
                tails.append(sure - chunk_chars)
            yield batch.assign(heads=heads, tails=tails)

    base = f"row long, key {kind}, i int, start long, last boolean, text string"
    order = Window.partitionBy("row").orderBy("i")
    return (rows.select("row", "key", "text").mapInPandas(chunks, base)
            .repartition("row", "i")
            .mapInPandas(pre_tokens, f"{base}, heads array<int>, tails array<int>")
            .withColumn("shared", F.array_intersect("heads", F.lag("tails").over(order)))
            .withColumn("cut", F.when(F.col("i") == 0, 0).otherwise(F.array_min("shared")))
            .withColumn("piece", F.count("cut").over(order).cast("int"))
            .withColumn("end", F.when(F.col("last"), F.length("text")).otherwise(
                chunk_chars + F.coalesce(F.lead("cut").over(order), F.lit(0))))
            .withColumn("from", F.coalesce("cut", F.lit(0)))
            .withColumn("part", F.substring("text", F.col("from") + 1, F.col("end") - F.col("from")))
            .select("row", "key", "piece", "i", "part").repartition("row", "piece")
            .groupBy("row", "piece").agg(F.first("key").alias("key"),
                                         F.sort_array(F.collect_list(F.struct("i", "part"))).alias("parts")))


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row (key, data) per row: the raw bytes of the tokens, joined. Null ids: no bytes.

    Bytes, not text: a cut between two tokens may lie inside a character.
    """
    lent = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(lent.value)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "data": [
                encoder.decode_bytes(np.frombuffer(i or b"", "<u4").tolist()) for i in batch["ids"]]})

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, data binary").withColumnRenamed("key", key)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: number of tokens, digest of its ids, and digest of the decoded bytes."""
    encoded = encode(docs, ranks)
    keyed = encoded.select(F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                    F.sha2("ids", 256).alias("ids_sha256")).alias("about"), "ids")
    return decode(keyed, ranks, key="about").select("about.*", F.sha2("data", 256).alias("decoded_sha256"))
