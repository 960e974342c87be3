r"""Conversations as one training text each, safe against control strings in the messages.

A turn is written as `<|im_start|>role\ntext<|im_end|>\n`. Every rendered conversation is
parsed again; a turn that doesn't come back as it was (its text holds a control string, or
something that looks like an escaped one) is escaped, until the whole text reads back
identical. Escaping puts one backslash before the bar of `<|`, and reading takes one away,
so texts that already hold backslashes there survive as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ESCAPABLE, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends at the line break, so its own line breaks and backslashes are spelt out."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and where the text starts and ends.

    Each turn runs from a start mark to the first end mark. Anything else raises ValueError.
    """
    turns, at = [], 0
    while at < len(formatted):
        line, stop = formatted.find("\n", at), formatted.find(END, at)
        if not formatted.startswith(START, at) or not at < line < stop:
            raise ValueError(f"no turn at character {at}")
        if not formatted.startswith("\n", stop + len(END)):
            raise ValueError(f"text behind the turn that ends at character {stop}")
        turns.append((unescape_role(formatted[at + len(START):line]),
                      unescape(formatted[line + 1:stop]), line + 1, stop))
        at = stop + len(END) + 1
    return turns


def render(turns: list[Turn]) -> str:
    """The conversation as text, with only those turns escaped that would not read back."""
    parts = []
    for role, text in turns:
        part = f"{START}{role}\n{text}{END}\n"
        try:
            back = [turn[:2] for turn in parse(part)]
        except ValueError:
            back = []
        if back != [(role, text)]:
            part = f"{START}{escape_role(role)}\n{escape(text)}{END}\n"
        parts.append(part)
    formatted = "".join(parts)
    if [turn[:2] for turn in parse(formatted)] != turns:
        raise ValueError("a conversation does not read back as it was written")
    return formatted


def format_conversations(turns: DataFrame, train_on: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text, loss_spans [(start, end)].

    `turns` has conv_id, turn, role and text. Turns are put in order of `turn`; rows that
    share a turn number follow each other by role and text, repeated rows stay. Null roles
    and texts count as empty, null turn numbers come first, and null conv_ids form one
    conversation. The spans, in characters, cover the texts of role `train_on`.
    """
    grouped = (turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("said"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [render([(t["role"], t["text"]) for t in said]) for said in batch["said"]]
            spans = [[{"start": a, "end": b} for role, _, a, b in parse(text) if role == train_on]
                     for text in texts]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": texts, "loss_spans": spans})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(
        run, f"conv_id {kind}, formatted string, loss_spans array<struct<start:int,end:int>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say: turns and trained text, as counts and digests."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"], batch["loss_spans"]):
                turns = parse(text)
                said = "".join(f"{role}\n{words}\n" for role, words, _, _ in turns)
                trained = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(turns), digest(said), len(trained), digest(trained), len(text)))
            yield pd.concat([batch[["conv_id"]], pd.DataFrame(rows, batch.index, columns=[
                "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])], axis=1)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(run, f"conv_id {kind}, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
