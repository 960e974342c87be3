"""URL rules: against SQL, and by hand on made-up URLs."""

import duckdb
import pytest

from buffercast.llm import url_filter
from buffercast.llm.jobs import url_verdicts
from compare import difference

# Made up: host and path in every odd form.
URLS = {
    "https://Shop.Example.com/en/a?x=/b": ("shop.example.com", "/en/a", "example.com/en/", "block"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://a.www.example.com/en/1": ("a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?://net/es/": ("example.com", "", None, "allow"),
    "http://net/es/": ("net", "/es/", "net/es/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://best-casino.org/": ("best-casino.org", "/", None, "block"),
    "http://best-casino.com/": ("best-casino.com", "/", "com/", "allow"),
    "http://casinos.org/": ("casinos.org", "/", None, "allow"),
    "http://" + "a." * 3000 + "net" + "/fr" * 3000 + "/": ("a." * 3000 + "net", "/fr" * 3000 + "/", "net/fr/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(url, "x", i) for i, url in enumerate([*URLS, *URLS])]
    return spark.createDataFrame(rows, "url string, host string, judged int").repartition(3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verdicts_match_sql(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS FROM '{data_root}/{folder}/pages.parquet'")
    want = con.execute(url_filter.URL_VERDICTS_SQL).df()
    assert difference(url_verdicts(spark, f"{data_root}/{folder}").toPandas(), want) is None


@pytest.mark.parametrize("filter_bytes", [url_filter.MAX_FILTER_BYTES, 0])
def test_rules_by_hand(spark, pages, monkeypatch, filter_bytes):
    """With room for no filter, lists are joined and give the same."""
    monkeypatch.setattr(url_filter, "MAX_FILTER_BYTES", filter_bytes)
    rules = spark.createDataFrame(url_filter.SITE_RULES, url_filter.RULES)
    got = url_filter.judge_urls(pages, rules)
    assert got.columns == ["url", "host", "judged"]
    rows = got.collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert tuple(r.judged) == URLS[r.url]
    assert url_filter.judge_urls(pages.where("host = 'y'"), rules).count() == 0
    assert {r.judged.verdict for r in url_filter.judge_urls(pages, rules.limit(0), spam_words=()).collect()} == {"allow"}


def test_rules_must_end_with_a_slash(spark, pages):
    with pytest.raises(ValueError):
        url_filter.judge_urls(pages, spark.createDataFrame([("block", "com", "/en")], url_filter.RULES))


@pytest.mark.parametrize("n_listed,n_keys", [(1000, 20_000), (15_000, 20_000), (20_000, 20_000), (0, 100)])
def test_cascade_is_exact(spark, n_listed, n_keys):
    keys = spark.range(n_keys).selectExpr("concat('host', id) AS key")
    listed = spark.range(n_listed).selectExpr("concat('host', id) AS key").union(spark.sql("SELECT 'elsewhere' AS key"))
    filters = url_filter.cascade(listed, keys)
    assert url_filter.is_listed(filters, [f"host{i}" for i in range(n_keys)]).tolist() == [i < n_listed for i in range(n_keys)]
