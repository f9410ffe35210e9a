"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark texts and documents are normalised to the same words.  Every window
of ``window`` consecutive benchmark words that occurs in the corpus becomes one
key of an automaton, and each document is scanned once.  Hits are reported as
word ranges and as character offsets in the original text.

Which windows occur is found first, by their hashes, so the automaton holds what
the corpus repeats and not the whole benchmark.  The documents are read twice,
whatever the benchmark's size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import as_bytes, text_function

WINDOW = 13
#: The filter of window hashes has 2 to this power bits, 16 MB.  A fuller filter lets more
#: hashes through to the exact comparison, and loses none.
FILTER_BITS = 27

#: Everything but ASCII letters, digits and other scripts separates words; ASCII letters are lower-cased.
NORMAL = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

HIT = pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
WINDOWS = pa.list_(pa.struct([("size", pa.int32()), ("hash", pa.int64()), ("words", pa.string())]))
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hits", pa.list_(HIT))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def characters(data: bytes) -> int:
    return len(data.decode("utf-8", "replace"))


def window_hashes(words: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all windows of 1, 2, ... words, by their place in the text."""
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) + 1, np.uint64)
    for size in range(1, min(longest, len(words)) + 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[size - 1 :]
        yield size, hashes


def windows_of(window: int) -> Callable[[bytes | None], list[dict]]:
    """A function that lists the windows of a benchmark text; a shorter text is one window."""

    def of(text: bytes | None) -> list[dict]:
        words, size, hashes = words_of(text), 0, ()
        for size, hashes in window_hashes(words, window):
            pass
        return [{"size": size, "hash": h, "words": b" ".join(words[i : i + size]).decode()} for i, h in enumerate(np.array(hashes, np.uint64).view(np.int64).tolist())]

    return of


def occurring(docs: DataFrame, windows: DataFrame, text: str, filter_bits: int) -> DataFrame:
    """The benchmark windows whose hash some document has.

    A filter of fixed size goes to the documents.  What passes it, each hash once a batch, is
    joined to the windows.
    """
    # At most one row for every 64 bits of the filter, and one for every size of window.
    place = windows.select(F.shiftrightunsigned("hash", 64 - filter_bits).alias("place"))
    filled = place.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits")).toArrow()
    sizes = {r["size"] for r in windows.select("size").distinct().collect()}
    bits = np.zeros(max(1, (1 << filter_bits) // 64), np.uint64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, longest = sent.value, max(sizes, default=0)
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for own in map(words_of, as_bytes(batch[0])):
                for size, hashes in window_hashes(own, longest):
                    if size in sizes:
                        at = hashes >> np.uint64(64 - filter_bits)
                        found.append(hashes[(table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)).view(np.int64))], ["hash"])

    return windows.join(docs.select(text).mapInArrow(candidates, "hash long").distinct(), "hash", "left_semi")


def scanner(windows: list[tuple[int | None, bytes]]) -> Callable[[bytes | None], dict]:
    """A function that finds the items' windows, given as ``(item, words)``, in a text."""
    codes: dict[bytes, int] = {}
    keys: dict[tuple[int, ...], set[int | None]] = {}
    for item, text in windows:
        keys.setdefault(tuple([codes.setdefault(w, len(codes) + 1) for w in text.split()]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, owners in keys.items():
        automaton.add_word(key, (len(key), sorted(owners, key=str)))
    automaton.make_automaton()

    def scan(text: bytes | None) -> dict:
        words = words_of(text)
        runs: list[list] = []
        last: dict[int | None, list] = {}
        if keys:
            for end, (size, owners) in automaton.iter(tuple([codes.get(w, 0) for w in words])):
                for item in owners:
                    run = last.get(item)
                    if run and end - size + 1 <= run[2] + 1:
                        run[1], run[2] = min(run[1], end - size + 1), end
                    else:
                        runs.append(run := [item, end - size + 1, end])
                        last[item] = run
        hits = []
        if runs:
            spans = [m.span() for m in WORD.finditer(text)]
            hits = [
                {"item_id": i, "first_word": a, "last_word": b, "start": characters(text[: spans[a][0]]), "end": characters(text[: spans[b][1]])}
                for i, a, b in runs
            ]
        covered, reach = 0, -1
        for a, b in sorted((a, b) for _, a, b in runs):
            covered += max(0, b - max(a - 1, reach))
            reach = max(reach, b)
        return {"n_words": len(words), "n_hit": covered, "hits": hits}

    return scan


def with_hits(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents with a struct column ``into``: ``n_words, n_hit, hits``.

    A document word is hit if it lies in any occurrence of a benchmark window;
    an item with fewer words than a window is one window.  ``hits`` has each
    item's ranges of words and characters.  The windows that occur anywhere are
    looked up at once and go to every task as one automaton; it grows with what the
    corpus repeats of the benchmark.  Items without words match nothing; a null item
    id is reported as null.  Null and empty documents have no words.  All other
    columns pass through.
    """
    listed = text_function(lambda: windows_of(window), WINDOWS)(F.col(item_text))
    windows = benchmark.select(F.col(item_id).cast("long").alias("id"), F.explode(listed).alias("w")).select("id", "w.*")
    found = occurring(docs, windows, text, filter_bits).select("id", "words").distinct().collect()
    sent = docs.sparkSession.sparkContext.broadcast([(r["id"], r["words"].encode()) for r in found])
    return docs.withColumn(into, text_function(lambda: scanner(sent.value), FOUND)(F.col(text)))


def contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a document's words, and at least one, are hit."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
