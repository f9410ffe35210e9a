import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import packing

TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True
ENCODER = packing.Encoder(packing.default_vocabulary())


def ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abé 1.'s\n\t  \x1c中"), max_size=30))
def test_ids_equal_the_tokenizers(text):
    assert np.frombuffer(ENCODER.ids(text), "<u4").tolist() == ids(text)[:-1]


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    lengths = np.random.default_rng(6).integers(1, 65, 3000)
    capacity = packing.Capacity(64, documents=5, attention=2500 + 64**2 // 2, by=by)
    sequence, offset = packing.best_fit(np.minimum(lengths, 60), capacity)
    bins = defaultdict(list)
    for s, o, n in zip(sequence, offset, np.minimum(lengths, 60), strict=True):
        bins[s].append((o, n))
    for cuts in bins.values():
        assert len(cuts) <= 5 and sum(n * n for _, n in cuts) <= 2500 + 64**2 // 2
        at = 0
        for o, n in sorted(cuts):
            assert o == at
            at += n
        assert at <= 64


def test_round_trip(spark):
    # Made-up texts; sequences put back together must give every document's ids.
    texts = [None, "", "one", "many words here " * 40, "x " * 37, *(f"text {i} " * i for i in range(30))]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    placed = packing.pack(df, packing.Capacity(32), group=40)
    rows, made = placed.collect(), {r["sequence_id"]: r["ids"] for r in packing.sequences(df, placed).collect()}
    assert all(len(s) <= 32 for s in made.values()) and sum(map(len, made.values())) == sum(r["length"] for r in rows)
    back = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        part = made[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"] and r["start"] == len(back[r["doc_id"]])
        assert r["length"] == 32 or r["piece"] == 0
        back[r["doc_id"]] += part
    assert dict(back) == {i: ids(t) for i, t in enumerate(texts)}
    assert packing.pack(df.limit(0)).count() == 0


def test_few_sequences_are_left_part_filled():
    lengths = np.random.default_rng(7).integers(1, 1025, 20000)
    sequence, _ = packing.best_fit(lengths, packing.Capacity())
    assert len(np.unique(sequence)) <= 1.01 * lengths.sum() / 1024
