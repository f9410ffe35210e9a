import itertools
import random

import pytest
import xxhash

from pitwall.llm import simhash
from pitwall.llm.components import smallest_reachable


def plain_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    root = {k: k for k in prints}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {k: top(k) for k in prints}


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(3)
    for _ in range(20000):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & flipped == 0 for m in masks)


@pytest.mark.parametrize("hot", [1000, 2])
def test_groups_match_all_pairs(spark, hot):
    # Texts made up for the test: copies with one word changed, added or upper-cased.
    rng = random.Random(4)
    texts = [None, "", "one", "One", "two words"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 150))]
        for _ in range(8):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(["x", "é", "y z"])
            texts.append(" ".join(copy))
        texts.append(" ".join(words).upper())
    rows = [(i * 7 % 1000, t, "kept out", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string, n int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df, hot=hot).collect()}
    prints = {i: plain_print(t) for i, t, *_ in rows}
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == components(prints, 4)


def test_null_and_repeated_ids_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, None)], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(df).collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
