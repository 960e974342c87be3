"""Documents packed into training sequences of a fixed length.

Bounded-space online best fit: each piece goes to the open sequence that it fills best, and
when too many sequences are open the fullest is closed. Pieces arrive in mixed batches, longest
first within a batch, so that the short ones fill what the long ones leave.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buffercast.llm.byte_bpe import encode_ids, encoding
from buffercast.llm.shared import cut_lineage

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 2000
BATCH_PIECES = 4000
# Batches packed by one task. Each task may leave its last open sequences part empty.
BATCHES_PER_TASK = 25
SEPARATOR_ID = 0


class OpenSequences:
    """Open sequences by free space: a bitset says which amounts occur, a list holds them."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.bits = self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of `length` tokens."""
        if fitting := self.bits >> length:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        self.open -= 1
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        return sequence


def token_pieces(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Rows (key, piece, start, length, ids_crc32[, ids]): each document's tokens and a separator.

    Only documents longer than `size` are cut; all their pieces but the first are full. A
    null text counts as empty and is the separator alone. Repeated rows each have their own
    pieces. ids: binary, 4 little-endian bytes per token.
    """
    lent = docs.sparkSession.sparkContext.broadcast(ranks)
    columns = ["key", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(lent.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                ids = np.append(encode_ids(encoder, text), np.uint32(SEPARATOR_ID)).astype("<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size)
                    part = ids[start:end].tobytes()
                    rows.append((key, piece, start, end - start, zlib.crc32(part), part)[:len(columns)])
            yield pd.DataFrame(rows, columns=columns).astype({"key": batch["key"].dtype})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, piece int, start long, length long, ids_crc32 long"
                            + ", ids binary" * with_ids).withColumnRenamed("key", key)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
         batches_per_task: int = BATCHES_PER_TASK) -> DataFrame:
    """`pieces` with sequence_id and offset; `length` says how many tokens each has.

    Lengths lie between 1 and `size`. Pieces of a sequence follow each other from offset 0
    without gaps. An empty table stays empty. Tasks take pieces by hash and in a fixed order,
    so a repeated task packs the same way.
    """
    pieces = cut_lineage(pieces)
    batches = pieces.count() // BATCH_PIECES + 1
    tasks = -(-batches // batches_per_task)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        space = OpenSequences(size, open_sequences)
        for batch in batches:
            placed = np.array([space.place(n) for n in batch["length"].tolist()], "int64").reshape(-1, 2)
            yield batch.drop(columns=["arrival", "mixed"]).assign(sequence_id=first + placed[:, 0], offset=placed[:, 1])

    mixed = F.xxhash64(*pieces.columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumns({"mixed": mixed, "arrival": F.pmod(mixed, F.lit(batches))})
            .repartition(tasks, "arrival").sortWithinPartitions("arrival", F.desc("length"), "mixed")
            .mapInPandas(run, f"{fields}, sequence_id long, offset long"))
