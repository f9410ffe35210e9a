import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm import language_model as lm

RELIABLE = 5


def discounts(counts):
    times = [sum(c == r for c in counts.values()) for r in range(1, RELIABLE + 2)]
    beyond = (RELIABLE + 1) * times[RELIABLE] / times[0] if times[0] else 1
    keep = {}
    for r in range(1, RELIABLE + 1):
        share = ((r + 1) * times[r] / (r * times[r - 1]) - beyond) / (1 - beyond) if times[r - 1] and beyond < 1 else 0
        keep[r] = round(65536 * (share if 0 < share < 1 else (r - 0.5) / r)) / 65536
    return lambda c: c * keep.get(c, 1)


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.words, self.pairs, self.contexts = Counter(), Counter(), Counter()
        for t in texts:
            tokens = [*t, None]
            self.words.update(tokens)
            self.pairs.update(zip(["<", *t], tokens, strict=True))
            self.contexts.update(["<", *t])
        self.n = sum(self.words.values())
        self.word_keep, self.pair_keep = discounts(self.words), discounts(self.pairs)

    def word(self, w):
        kept = sum(map(self.word_keep, self.words.values()))
        whole = self.n + (self.n > RELIABLE)
        return (self.word_keep(self.words[w]) if w in self.words else whole - kept) / whole

    def chance(self, h, w):
        if not self.contexts[h]:
            return self.word(w)
        after = {b: c for (a, b), c in self.pairs.items() if a == h}
        kept = sum(map(self.pair_keep, after.values()))
        whole = self.contexts[h] + (self.contexts[h] > RELIABLE)
        if w in after:
            return self.pair_keep(after[w]) / whole
        return (1 - kept / whole) / (1 - sum(map(self.word, after))) * self.word(w)


@pytest.mark.parametrize("tokens", [10**6, 40])
def test_scores_match_a_model_of_dictionaries(spark, monkeypatch, tokens):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    docs = [rng.choices(vocabulary, weights, k=rng.randrange(30)) for _ in range(120)]
    docs[3] = ["new", "words", "new"]
    rows = [(i, " \n".join(d).upper() if d else None, i % 4 == 3, 0.0) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, out boolean, score double")
    model = Plain([d for i, d in enumerate(docs) if i % 4 != 3])
    for h in ["<", "w0", "w7", "w59"]:
        assert math.isclose(sum(model.chance(h, w) for w in [*model.words, "unknown"]), 1)
    monkeypatch.setattr(lm, "PART_ENTRIES", tokens)
    got = {r["doc_id"]: r for r in lm.score_texts(df, F.col("out")).collect()}
    assert len(got) == len(docs)
    for i, d in enumerate(docs):
        r, all_tokens = got[i], [*d, None]
        want = sum(math.log10(model.chance(h, w)) for h, w in zip(["<", *d], all_tokens, strict=True))
        base = sum(math.log10((model.words[w] + 0.1) / (model.n + 0.1 * (len(model.words) + 1))) for w in all_tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["held_out"]) == (len(all_tokens), sum(w in model.words for w in all_tokens), model.n, i % 4 == 3)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isclose(r["score"], want, rel_tol=1e-6), (i, r["score"], want)


def test_nothing_to_learn_or_score(spark):
    df = spark.createDataFrame([(None, None), (1, "a b")], "doc_id long, text string")
    assert {(r["doc_id"], r["n_tokens"], r["score"]) for r in lm.score_texts(df, F.lit(True)).collect()} == {(None, 1, 0.0), (1, 3, 0.0)}
    assert lm.score_texts(df.limit(0), F.lit(False)).count() == 0
