import math
import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, anchor int"


def by_sorting(rows, is_anchor):
    """The same result from sorting all scores of every anchor."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            out |= {(a, p, rank, i, -p_score, -s) for rank, (s, i, _) in enumerate(fits[:10], 1)}
    return out


def mined(spark, rows, is_anchor="vec_id % 10 = 0"):
    df = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, F.expr(is_anchor)).collect()]
    assert len(got) == len(set(got))
    return set(got)


def made_up_rows(rng, n, size):
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        rows.append((i, [rng.gauss(0.3 if j == label else 0.1, 0.1) for j in range(size)], label))
    return rows


def test_windows_match_sorting_all_scores(spark, monkeypatch):
    rng = random.Random(6)
    rows = made_up_rows(rng, 300, 6)
    # Ties, copies, opposite vectors and rows without a usable vector.
    rows += [(300 + i, rows[7][1], i % 4) for i in range(60)]
    rows += [(400 + i, [-x for x in rows[i][1]], 1) for i in range(30)]
    rows += [(450, None, 1), (460, [None] * 6, 1), (470, [math.nan] * 6, 1), (480, [math.inf] * 6, 2), (490, [0.1] * 6, None), (None, [0.1] * 6, 1), (500, [], 1), (510, [0.5], 2)]
    want = by_sorting(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000 and mined(spark, rows) == want
    # Small blocks, so that every anchor's rows come from many.
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 100)
    monkeypatch.setattr(hard_negatives, "CHUNK", 2)
    assert mined(spark, rows) == want


def test_equal_scores_everywhere(spark):
    rows = [(i, [0.5, 0.5], 0 if i < 20 else 1) for i in range(40)] + [(50 + i, [0.4, 0.4], 1) for i in range(20)]
    assert mined(spark, rows) == by_sorting(rows, lambda i: i % 10 == 0)


def test_repeated_ids_no_rows_and_no_anchors(spark):
    rows = [(10, [1.0], 1), (10, [2.0], 1), (11, [1.0], 1), (12, [0.5], 2), (12, [0.5], 2)]
    assert mined(spark, rows) == {(10, 11, 1, 12, 65536, 32768)}
    assert mined(spark, []) == set()
    assert mined(spark, rows, "cast(null as boolean)") == set()


def test_large_components_score_exactly():
    a, b = [[4194301.0, 4194299.0] * 400], [[4194303.0, -4194297.0] * 400, [4194303.0] * 800]
    want = [[sum(int(x) * int(y) for x, y in zip(a[0], row)) for row in b]]
    assert hard_negatives.products(np.array(a), np.array(b)).tolist() == want
