from pyspark.sql import Observation
from pyspark.sql import functions as F

from masque.llm import url_filter
from masque.llm.labelled_urls import labelled_urls
from masque.llm.url_filter import Rule

RULES = (Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
         Rule("net", "/es/", "block"))


def brute(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        ends = min([rest.index(c) for c in "?#" if c in rest], default=len(rest))
        rest = rest[:ends]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, rule and rule.text, rule and rule.verdict


URLS = ["http://A.Example.com/en/1?x=/y", "https://www.example.com/en/", "x://www.example.com/EN/", "ftp://net/es/a#b", "http://host.net/es",
        "http://notexample.com/en/1", "http://com", "http://com/", None, "", "no scheme/en/", "://x.com/a://b", "a\nb://x.net/es/\nc",
        "http://x.com?q=/en/", "http://ÀB.COM/Ünï", "http://" + "sub." * 3000 + "example.com/en/" + "a" * 30_000]


def test_rules_and_parts(spark):
    pages = spark.createDataFrame([(n, u, "clash", 1) for n, u in enumerate(URLS + URLS)], "page_id long, url string, host string, ngrams int")
    rows = url_filter.filter_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        host, path, rule, verdict = brute(r["url"])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_the_model_carries_the_labels_over_to_new_hosts(spark):
    def site(n, spam):
        return (f"{'cheap-pills' if spam else 'garden-notes'}{n}.test", f"/{'buy-now' if spam else 'article'}/{n}", float(spam))

    labelled = spark.createDataFrame([site(n, n % 3 == 0) for n in range(120)], "host string, path string, blocked double")
    new = [(n, "http://" + "".join(site(n, n % 3 == 0)[:2])) for n in range(500, 620)]
    found = url_filter.filter_urls(spark.createDataFrame(new, "page_id long, url string"), RULES, labelled).collect()
    right = sum((r["verdict"] == "block") == (r["page_id"] % 3 == 0) for r in found)
    assert right >= 0.95 * len(new)


def test_without_labels_of_both_kinds(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, blocked double")
    assert {r["verdict"] for r in url_filter.filter_urls(pages, RULES, none).collect()} == {"allow"}
    one = spark.createDataFrame([("x.org", "/", 1.0)], none.schema)
    assert {r["verdict"] for r in url_filter.filter_urls(pages, RULES, one).collect()} == {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_held_out_urls_of_the_labelled_table(spark):
    urls = labelled_urls(spark)
    held_out = F.pmod(F.xxhash64("host"), F.lit(5)) == 0
    model = url_filter.train(urls.where(~held_out))
    scored = url_filter.blocked_score(urls.where(held_out), model, "score").collect()
    right = sum((r["score"] >= url_filter.BLOCKED_FROM) == (r["blocked"] == 1) for r in scored)
    assert len(scored) > 300 and right >= 0.95 * len(scored)
    kinds = urls.groupBy(F.substring_index("host", ".", -1), F.substring(F.col("path"), 1, 4)).agg(F.count_distinct("blocked"))
    assert {r[2] for r in kinds.collect()} == {2}


def test_sites_that_no_label_names(spark):
    # Invented sites: only one word, or none at all, is known from the labelled table.
    pages = spark.createDataFrame([("http://m.ruletti-casino.example.org/fi/3", "block"), ("http://qwerzu.example.net/en/44.html", "allow"),
                                   ("https://blog.thenthe.example.com/fr/9?x=1", "allow"), ("http://pills4u.test/de/", "block"),
                                   ("http://www.museumsinsel.test/de/1", "allow")], "url string, expected string")
    assert all(r["verdict"] == r["expected"] for r in url_filter.filter_urls(pages, ()).collect())


def test_runs_after_an_observed_job(spark):
    """Observed metrics leave objects in the session that fitted models must not carry to the executors."""
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    pages = spark.createDataFrame([(n, u, "kept") for n, u in enumerate(URLS)], "page_id long, url string, rule_verdict string")
    assert {r["rule_verdict"] for r in url_filter.filter_urls(pages, RULES).collect()} == {"kept"}
