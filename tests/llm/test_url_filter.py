import random

from pyspark.sql import functions as F

from weft.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_host_path_and_rules(spark):
    cases = {"http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"), "x://b.net/EN/": ("b.net", "/EN/", "net/", "block"),
             "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
             "http://net": ("net", "", None, "allow"), "http://h?x=http://y.net/z": ("h", "", None, "allow"), "mailto:x": ("", "", None, "allow"),
             "": ("", "", None, "allow"), "http://w.org/fr/\nx": ("w.org", "/fr/\nx", "org/fr/", "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "mine", "x") for i, u in enumerate(cases)], "page_id long, url string, rule string, rules string")
    weights = url_filter.train(spark.createDataFrame([], "url string, blocked int"))
    rows = url_filter.judge(pages, "url", spark.createDataFrame(RULES, "host string, path string, verdict string"), weights).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == dict(enumerate(cases.values()))
    assert rows[0]["rules"] == "x"


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    def url(bad):
        host = rng.choice(["cheap-loans", "lucky-win"]) if bad else "".join(rng.choice(["ka", "lo", "mi", "ter"]) for _ in range(3))
        return f"https://{rng.choice(['www.', 'm.', ''])}{host}{rng.choice(['.test', '.example'])}/{rng.randint(0, 999)}"
    rows = [(i, url(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, url string, blocked int")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    got = url_filter.judge(df.where("id >= 400"), "url", none, url_filter.train(df.where("id < 400")))
    assert got.where((F.col("verdict") == "block") == (F.col("blocked") == 1)).count() >= 490
