"""Text scores against a plain version of both models, with dictionaries and one byte at a time."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from buffercast.llm import language_model

CONTEXT = 5


def words_of(text):
    return [w.encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))
            for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def line_of(text):
    return b"\n" * CONTEXT + b" ".join(words_of(text)) + b"\n"


def matching_score(taught, text):
    followers = defaultdict(Counter)
    for line in map(line_of, taught):
        for i in range(CONTEXT, len(line)):
            for k in range(CONTEXT + 1):
                followers[line[i - k:i]][line[i]] += 1
    score, line = 0.0, line_of(text)
    for i in range(CONTEXT, len(line)):
        ruled_out = set()
        for k in range(CONTEXT, -1, -1):
            left = {b: n for b, n in followers.get(line[i - k:i], {}).items() if b not in ruled_out}
            if line[i] in left:
                score += math.log10(left[line[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                score += math.log10(len(left) / (sum(left.values()) + len(left)))
                ruled_out |= set(left)
        else:
            score -= math.log10(256 - len(ruled_out))
    return score


def single_word_score(taught, text):
    counts = Counter(w for t in taught for w in [*words_of(t), None])
    room = counts.total() + 0.1 * (len(counts) + 1)
    return sum(math.log10((counts[w] + 0.1) / room) for w in [*words_of(text), None])


def test_scores_match_the_plain_models(spark):
    # Made up: odd spaces, letters outside ASCII, empty and null texts, words never taught.
    taught = ["The cat sat on the mat, the END", "a cat\tand a  dog", "Über den Wolken", "", None, "the the the theme"]
    asked = ["the cat sat", "The Dog and the mat", "zzz über\x0bthe", "", None, "ÜBER", "x" * 300]
    frames = [spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (asked, taught)]
    rows = {r.doc_id: r for r in language_model.score_documents(*frames).collect()}
    assert {i: r.score for i, r in rows.items()} == pytest.approx({i: matching_score(taught, t) for i, t in enumerate(asked)})
    assert {i: r.base_score for i, r in rows.items()} == pytest.approx(
        {i: single_word_score(taught, t) for i, t in enumerate(asked)})


def test_a_task_scores_a_bounded_part_of_its_rows_at_a_time():
    # Made up: texts of one letter, some of them empty.
    batch = pd.DataFrame({"doc_id": range(60), "text": ["x" * (i % 3 * 10) for i in range(60)]})
    parts = list(language_model.row_groups(batch, chars=100))
    assert pd.concat(parts).equals(batch)
    assert len(parts) == 7 and max(part["text"].str.len().sum() for part in parts) <= 120
