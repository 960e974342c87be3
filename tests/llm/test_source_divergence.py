"""Differences between sources: against SQL, and on small made-up rows."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from buffercast.llm import source_divergence as divergence
from buffercast.llm.jobs import source_divergence_report
from compare import difference


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{data_root}/{folder}/documents.parquet'")
    want = con.execute(divergence.SOURCE_DIVERGENCE_SQL).df()
    assert difference(source_divergence_report(spark, f"{data_root}/{folder}").toPandas(), want) is None


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: null and blank texts, a source without words, a language without kept terms."""
    rows = [("Red RED blue", "en", "a"), ("red, green?", "en", "b"), ("red", "en", "b"), (None, "en", "c"),
            ("une", "fr", "a"), ("deux", "fr", None), ("x" * 70_000, None, "a")]
    return spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, rank int")


@pytest.mark.parametrize("held", [1, 5, 1000])
def test_stripes_add_up_however_often_they_leave_the_task(monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    texts = ["a b a", "b c", "a"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 3, "source": ["x", "x", "y"]})
    counts = Counter()
    for rows in divergence.fold(iter([batch])):
        for row in rows.to_pylist():
            counts.update({(row["term"], c["source"]): c["n"] for c in row["counts"]})
    assert counts == {("a", None): 2, ("a", "x"): 2, ("a", "y"): 1, ("b", None): 2, ("b", "x"): 2, ("c", None): 1,
                      ("c", "x"): 1, (None, "x"): 2, (None, "y"): 1}


def test_shares_by_hand(docs):
    rows = {(r.lang, r.source, r.part, r.item): (r.value, r["rank"])
            for r in divergence.source_divergence(docs, min_docs=2).collect()}
    # One term is kept, red, so that every source's share of it is the whole.
    assert rows == {("en", x, "pair", y): (0, i + 1) for x in "abc" for i, y in enumerate(sorted({*"abc"} - {x}))} | {
        ("fr", "a", "pair", ""): (0, 1), ("fr", "", "pair", "a"): (0, 1)}
    rows = {(r.source, r.part, r.item): r.value
            for r in divergence.source_divergence(docs.where("lang = 'en'"), min_docs=1).collect()}
    # Terms red, blue, green; a: 2, 1, 0 of 3; b: 2, 0, 1 of 3; the language: 4, 1, 1 of 6.
    share = lambda n, total: 1 + 10**9 * (n + 5) // (total + 15)
    assert rows["a", "pair", "b"] == 2 * (share(1, 3) - share(0, 3))
    assert rows["a", "term", "blue"] == share(1, 3) - share(1, 6)
    assert ("a", "term", "green") not in rows


def test_only_the_foremost_terms_are_listed(spark):
    words = [chr(97 + i) * 3 for i in range(20)]
    docs = spark.createDataFrame([(" ".join(words), "en", "a"), ("other " * 50, "en", "b")], "text string, lang string, source string")
    rows = divergence.source_divergence(docs, min_docs=1, top=5).where("part = 'term' AND source = 'a'").orderBy("rank")
    assert [(r["item"], r["rank"]) for r in rows.collect()] == [(w, i + 1) for i, w in enumerate(words[:5])]


def test_no_documents_no_rows(docs):
    assert divergence.source_divergence(docs.where("rank = 0")).count() == 0
