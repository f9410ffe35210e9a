import random
import re

import pytest
from pyspark.sql import functions as F

from pitwall.llm import licenses

WORDS = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def stands_in(notice, words):
    """Whether any run of words is the notice with few enough edits."""
    fixed, size = {w for w in notice.split() if len(w) <= 3}, len(notice.split())
    for i in range(len(words)):
        for j in range(i + 1, min(len(words), i + size + 3) + 1):
            run = words[i:j]
            if fixed <= set(run) and distance(" ".join(run), notice) <= licenses.edits_allowed(notice):
                return True
    return False


def misspelt(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + rng.choice("abc e") + text[i:], text[:i] + rng.choice("abcé") + text[i + 1 :]])
    return text


def test_misspelt_notices_match_edit_distances():
    # Misspelt licence notices made up for the test.
    rng = random.Random(7)
    for label, notice in licenses.NOTICES:
        search = licenses.fuzzy_search(((label, notice),))
        for _ in range(12):
            words = ["one", "license", "under"] + misspelt(rng, notice, rng.randrange(6)).split() + ["the", "public"]
            found = search(f" {' '.join(words)} ")
            assert bool(found) == stands_in(notice, words), (notice, words, found)
            assert all(e == distance(" ".join(words)[a - 1 : b - 1], notice) for _, e, a, b in found)


def scan(spark, texts):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, places int")
    return [r["l"] for r in df.select("doc_id", licenses.license_notices(F.col("text")).alias("l")).orderBy("doc_id").collect()]


def test_phrases_match_word_by_word(spark):
    rng = random.Random(8)
    parts = ["MIT License", "mit-license", "permit license", "CC BY", "ccby", "GNU General\nPublic License", "apache", "license.", "über", "x1", "\x00"]
    texts = [None, "", "...", "mit license"] + [rng.choice([" ", ", "]).join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(60)]
    for text, got in zip(texts, scan(spark, texts)):
        words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = [(label, i) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert got["n_words"] == len(words) and sorted(map(tuple, got["places"])) == sorted(want)


@pytest.mark.parametrize(
    "text, notice, edits",
    [
        ("Ünder: Released under the MIT Licence.", "Released under the MIT Licence", 1),
        ("é (Mozila\nPublic  License)", "Mozila\nPublic  License", 1),
        ("Licensed under CC BY-NC 4.0.", "CC BY-NC", 0),
        ("GNU Afero General Public License", "GNU Afero General Public License", 1),
    ],
)
def test_notices_are_reported_in_the_original_text(spark, text, notice, edits):
    [found] = scan(spark, [text])
    [hit] = found["notices"]
    assert text[hit["start"] : hit["end"]] == notice and hit["edits"] == edits


def test_ordinary_text_has_no_notice(spark):
    texts = ["He has a driving license and the permit office said it was public.", "The general public may use the source and the commons.", "a" * 2_000_000]
    assert [(r["notices"], r["score"]) for r in scan(spark, texts)] == [([], 0.0)] * 3


def test_every_repeated_notice_counts(spark):
    [found] = scan(spark, ["all rights reserved " * 5000])
    assert len(found["notices"]) == 5000 and found["score"] == 1.0
