import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from pitwall.llm import filter_audit


def failing(text, earlier_texts):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": text in earlier_texts,
    }


def by_filtering(docs, labels):
    """The same report from applying the filters one after another, in every order."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    fails = [(s, {k for k, v in failing(t, {u for j, u, _ in docs if None not in (i, j) and j < i}).items() if v}, labels.get(i, (0, 0))) for i, t, s in docs]
    out = {}
    for part in {s for _, _, s in docs}:
        mine = [(f, q) for s, f, q in fails if s == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failed = sum(name in f for f, _ in mine)
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failed - len(gone), sum(f == {name} for f, _ in mine), sum(q[0] == 1 for _, q in gone), sum(q[1] == 1 for _, q in gone),
                ]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(total[name])
    return {k: tuple(v) for k, v in out.items()}


def report(spark, docs, labels):
    df = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, mask string, n int")
    known = spark.createDataFrame([(i, q == 1, t == 1) for i, (q, t) in labels.items()], "doc_id long, good boolean, toxic boolean")
    rows = filter_audit.interactions(df, F.col("source"), filter_audit.text_filters(), "E", known).collect()
    return rows, {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in rows}


def test_all_orders_match_filtering_in_turn(spark):
    # Texts made up for the test, to fail every mix of filters.
    rng = random.Random(5)
    texts = [None, "", " \t\n\x0b", "short # text", "x" * 300, "\x1ca b c"]
    for size in (150, 199, 200, 201, 400):
        for variety in (0.3, 0.5, 0.9):
            words = [f"w{rng.randrange(int(size * variety) + 1)}" for _ in range(size)]
            texts += [" ".join(words), "\n".join(words).title(), " ".join(words) + " 5 %"]
    docs = [(i * 17 % 1009, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(160)]
    docs += [(docs[0][0], docs[0][1], "web"), (None, texts[6], "web"), (None, None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs if i is not None and rng.random() < 0.6}
    rows, got = report(spark, docs, labels)
    assert len(rows) == len(got) == 3 * 600
    assert got == by_filtering(docs, labels)


def test_copies_of_a_text_meet_only_their_first(spark):
    docs = [(i, "again and again", "web") for i in range(3000)]
    _, got = report(spark, docs, {})
    assert got["web", "EABCD", 1] == (1, 2999, 0, 0, 0, 0, 2999 * 60)


def test_no_documents_and_repeated_labels(spark):
    assert report(spark, [], {})[0] == []
    df = spark.createDataFrame([(1, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, None, False), (1, True, None), (1, False, None)], "doc_id long, good boolean, toxic boolean")
    rows = filter_audit.interactions(df, F.col("source"), filter_audit.text_filters(), "E", labels).where("filter_order = 'ABCDE' and step = 1").collect()
    assert [tuple(r)[3:] for r in rows] == [(0, 1, 0, 1, 1, 0, 120)]
