import random
import re

from pyspark.sql import functions as F

from pitwall.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for i in range(max(1, len(w) - 12) if w else 0):
            window = w[i : i + 13]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item)
    return len(own), len(hit), found


def test_hits_match_a_plain_search(spark):
    # Made-up words from a tiny vocabulary, so that items and documents overlap by chance.
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["Ab", "c", "é", "d1"]) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 5, 14, 20]))) for i in range(8)] + [(3, text(6)), (9, None)]
    docs = [None, "", "...", *(text(rng.randrange(80)) for _ in range(60))]
    docs += [text(10) + (t or "") + text(3) for _, t in items]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id int, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for bits in (27, 6):
        for r in decontaminate.with_hits(df, bench, "found", filter_bits=bits).collect():
            f, t = r["found"], docs[r["doc_id"]]
            assert (f["n_words"], f["n_hit"], {h["item_id"] for h in f["hits"]}) == plain(t, items), t
            for h in f["hits"]:
                assert words(t[h["start"] : h["end"]]) == words(t)[h["first_word"] : h["last_word"] + 1]


def test_limit_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rest = lambda n: " ".join(f"x{i}" for i in range(n))
    docs = spark.createDataFrame([(1, f"{passage} {rest(247)}"), (2, f"{passage} {rest(248)}"), (3, None)], "doc_id int, text string")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    judged = lambda d, b: {r[0]: r[1] for r in decontaminate.with_hits(d, b, "f").select("doc_id", decontaminate.contaminated(F.col("f"))).collect()}
    assert judged(docs, bench) == {1: True, 2: False, 3: False}
    assert judged(docs, bench.limit(0)) == {1: False, 2: False, 3: False}
    assert judged(docs.limit(0), bench) == {}
