"""The pipeline removes a passage of 51 short words that two documents share, and little else."""

import random

import corpus_pipeline

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def words(seed, n):
    """Made up: words of three to six letters that no other seed has in this order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(3, 6))) for _ in range(n))


def test_short_shared_passages_go(spark):
    shared = words(0, 51)
    own = [words(i, 60) for i in range(1, 5)]
    rows = [(1, f"{own[0]} {shared} {own[1]}"), (2, f"{own[2]} {shared}"), (3, own[3])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left[3].text == own[3]
    assert not any(word in left[i].text.split() for i in (1, 2) for word in shared.split()[2:-2])
    assert all(len(left[i].text) >= len(rows[i - 1][1]) - len(shared) - 2 and left[i].n_chars == len(left[i].text)
               for i in (1, 2))
