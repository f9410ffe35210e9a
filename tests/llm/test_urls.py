import random

from pyspark.sql import functions as F

from pitwall.llm import urls

RULES = (urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("allow", "net", "/a/"))


def test_parts_rules_and_terms(spark):
    cases = {
        "https://M.Example.ORG/es/1?x=/y#z": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "https://notexample.org": ("notexample.org", "", None, "allow"),
        "http://site.net/a/xxx": ("site.net", "/a/xxx", "net/a/", "allow"),
        "http://site.net/b/xxx": ("site.net", "/b/xxx", None, "block"),
        "http://site.net/xxxl": ("site.net", "/xxxl", None, "allow"),
        "http://site.net/poker": ("site.net", "/poker", None, "allow"),
        "http://site.net/poker/poker": ("site.net", "/poker/poker", None, "allow"),
        "http://c.net/p%6Fker-1?q=Casino": ("c.net", "/p%6Fker-1", None, "block"),
        "http://sussex.ac.uk?a://b/casinos": ("sussex.ac.uk", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "i int, url string, verdict string")
    rows = df.orderBy("i").select(urls.url_verdict(F.col("url"), RULES).alias("v")).collect()
    assert [(r["v"]["host"], r["v"]["path"], r["v"]["rule"], r["v"]["verdict"]) for r in rows] == list(cases.values())
    assert df.limit(0).select(urls.url_verdict(F.col("url"))).count() == 0


def test_ordinary_pages_pass_in_every_language():
    judge = urls.judge((), urls.vocabulary())
    ordinary = ["city.gov/adult-education/free-courses", "uni.edu/serial-port/free-manual", "essex.ac.uk/sussex", "b.de/apotheke/kostenlos", "v.fr/pharmacie/gratuit", "a.es/farmacia-gratis", "n.org/poker"]
    unwanted = ["x.de/pornos", "free-bets.com/1", "casino-win.com", "w.de/sportwetten-bonus", "j.fr/casino/gratuit", "t.es/apuestas?tragaperras", "a.com/cheap-free-hot-dating"]
    assert [judge(f"https://{u}".encode())["verdict"] for u in ordinary + unwanted] == ["allow"] * len(ordinary) + ["block"] * len(unwanted)


def plain_weight(url, weights):
    """Every term at every place, with no letter on either side."""
    url = f" {url.lower()} "
    return sum(w for t, w in weights.items() if any(url[i : i + len(t)] == t and not url[i - 1].isalpha() and not url[i + len(t)].isalpha() for i in range(1, len(url) - len(t))))


def test_weights_match_a_plain_search():
    rng = random.Random(4)
    weights = {"ab": 0.25, "abc": 0.75, "b": 0.25, "ca": 1.0}
    judge = urls.judge((), weights)
    for _ in range(500):
        url = "".join(rng.choice("aAbc-/1") for _ in range(rng.randrange(20)))
        assert judge(url.encode())["weight"] == plain_weight(url, weights), url
