import random

from pyspark.sql import functions as F

from pitwall.llm import toxicity

# Invented insults with endings, so that tests hold no real ones.
STEMS, ENDINGS = ["grubble", "snorvex", "plimmok"], ["", "s", "ing", "ed", "ish", "ly"]


def sample(n, seed, endings):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randrange(5, 120))], int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + rng.choice(endings))
        rows.append((i, " ".join(words), rng.choice(["en", "de", None]), toxic))
    return rows


def test_held_out_accuracy_on_unseen_forms(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    known = spark.createDataFrame(sample(900, 9, ENDINGS[:4]), schema)
    model = toxicity.fit(known.drop("toxic"), known.select("doc_id", "toxic"))
    test = spark.createDataFrame(sample(400, 10, ENDINGS[4:]), schema)
    rows = test.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score"), toxicity.threshold(F.col("lang"), model).alias("t")).collect()
    assert sum((r["score"] >= 0.3) == r["toxic"] for r in rows) >= 0.97 * len(rows)
    assert sum((r["score"] >= r["t"]) == r["toxic"] for r in rows) >= 0.97 * len(rows)


def test_stems_in_long_words_are_found():
    # Made-up words of many syllables; toxic texts hold some that begin like an invented insult.
    rng = random.Random(11)
    syllables = [a + b for a in "bdfklmnprst" for b in "aeiou"]
    word = lambda n: "".join(rng.choices(syllables, k=n))

    def texts(n):
        for i in range(n):
            words = [word(rng.randrange(2, 12)) for _ in range(rng.randrange(50, 300))]
            words[:: len(words) // 5] = [(rng.choice(["damosi", "fepuro"]) if i % 8 == 0 else "") + word(9) for _ in words[:: len(words) // 5]]
            yield " ".join(words).encode(), int(i % 8 == 0)

    score = toxicity.scorer(toxicity.train(*zip(*texts(400), strict=True)))
    found = [(score(text) >= 0.3, toxic) for text, toxic in texts(200)]
    assert sum(f for f, toxic in found if toxic) >= 23 and sum(f for f, toxic in found if not toxic) <= 9


def test_every_labelled_text_counts(spark):
    # Every toxic text has a made-up word of its own; four fifths of the texts train the model.
    rng = random.Random(12)
    own = ["".join(rng.choices("bdfklmnprstaeiou", k=12)) for _ in range(6000)]
    rows = [(i, f"{word} {word} {word}", "en", i % 2) for i, word in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3)
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    whole = [toxicity.pieces([word.encode()])[0][-1] for word in own[1::2]]
    assert 0.75 <= (model.embeddings[whole, 0] > 0.1).mean() <= 0.85


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, toxic int"
    rows = [(1, None, None, 1), (2, "", "en", 0), (3, "a", "en", None), (None, "b " * 50000, "en", 1)]
    df = spark.createDataFrame(rows, schema)
    for model in (toxicity.fit(df.drop("toxic"), df.select("doc_id", "toxic")), toxicity.fit(df.limit(0), df.limit(0))):
        scores = [r[0] for r in df.select(toxicity.toxicity(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
