"""Periodic runs of words: against a plain search through all periods."""

import hashlib
import random

import pytest

from buffercast.llm import periodic_runs


def runs_of(words):
    """All runs (start, length, period), found by trying each period at each word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if length >= max(6, 4 * period) and not any(
                    words[i:end + period - less] == words[i + less:end + period] for less in range(1, period)):
                found.append((i, length, period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(seed):
    rng, words = random.Random(seed), []
    letters = "abcde"[:rng.randint(1, 5)]
    while len(words) < rng.randint(0, 150):
        words += rng.choices(letters, k=rng.randint(1, 9)) * rng.choice([1, 1, 4, 7])
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_match_a_plain_search(seed):
    texts = [repetitive(100 * seed + i) for i in range(30)]
    for words, (runs, rest) in zip(texts, periodic_runs.searched([" ".join(words).encode() for words in texts])):
        want = runs_of(words)
        assert [tuple(r.values()) for r in runs] == want
        assert rest == collapsed(words, want)


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: null, blank, short and very long texts, copies, odd spaces."""
    long = " ".join(f"w{i}" for i in range(3000))
    texts = [None, "", " \n ", "a a a a a", "a a a\ta\na a", f"x {long} {long} {long} {long} y", "é b é b " * 4, "a " * 50_000]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[4]])],
                                 "doc_id long, text string, periodic string").repartition(2)


def test_odd_texts(docs):
    got = {r.doc_id: r for r in periodic_runs.with_runs(docs).collect()}
    assert len(got) == 9
    runs = {i: [tuple(x) for x in r.periodic.runs] for i, r in got.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(1, 12_000, 3000)], 6: [(0, 8, 1)],
                    7: [(0, 50_000, 1)], 8: [(0, 6, 1)]}
    assert [got[i].periodic.collapsed for i in (0, 2, 3, 4, 6)] == ["", "", "a a a a a", "a", "é b"]
    assert len(got[5].periodic.collapsed.split()) == 3002
    assert periodic_runs.with_runs(docs.where("doc_id < 0")).count() == 0


def test_report_names_the_longest_run(spark):
    words = "a b a b a b a b c c c c c c c c d e".split()
    row = periodic_runs.run_report(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (1, 2, 0, 8, 2, 4000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c d e").hexdigest()
