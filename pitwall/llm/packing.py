"""Best-fit packing of tokenised documents into sequences of bounded size.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths).  A piece goes to the open sequence that has room
in all three and scores best, by the norm of what would remain or by the
dot-product of what the piece needs and what is left.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import text_function

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2
#: Spaced words whose ids a task remembers at a time.
REMEMBERED = 400_000

PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and what each measure weighs in choosing one.

    By default only tokens bind: pieces of at most ``tokens`` in total can
    neither be more than ``tokens`` pieces nor cost more than its square.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Encoder(dict):
    """Token ids of whole texts as little-endian 32-bit numbers.

    A single space between two other characters always begins a new unit of
    the split pattern, so a text is cut there and the ids of each spaced word
    are looked up.  Words that touch other white space at an edge could join
    with it; a text that has any is encoded in one go.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def whole(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        alone = word and not word[0].isspace() and not word[-1].isspace()
        self[word] = ids = self.whole(" " + word) if alone else None
        return ids

    def ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if len(self) > REMEMBERED:
            self.clear()
        if not rest or self[first] is None:
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:
            return self.whole(text)


def token_ids(text: Column, vocabulary: str | None = None) -> Column:
    """A text's token ids with the end token; a null text has only that."""
    path = vocabulary or default_vocabulary()

    def prepare() -> Callable[[bytes | None], list[int]]:
        encoder = Encoder(path)
        return lambda data: [*np.frombuffer(encoder.ids((data or b"").decode()), "<u4").tolist(), END]

    return text_function(prepare, pa.list_(pa.int32()))(text)


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first that takes what is over."""
    first = length % size or size
    return [(0, min(first, length))] + [(at, size) for at in range(first, length, size)]


def pieces(text: Column, size: int, vocabulary: str | None = None) -> Column:
    """A text's pieces with their place, length and the CRC-32 of their ids."""
    path = vocabulary or default_vocabulary()

    def prepare() -> Callable[[bytes | None], list[dict]]:
        encoder, end = Encoder(path), np.array([END], "<u4").tobytes()

        def of(data: bytes | None) -> list[dict]:
            ids = encoder.ids((data or b"").decode()) + end
            return [{"piece": i, "start": a, "length": n, "ids_crc32": zlib.crc32(ids[4 * a : 4 * (a + n)])} for i, (a, n) in enumerate(cut(len(ids) // 4, size))]

        return of

    return text_function(prepare, PIECES)(text)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; the longest pieces are placed first."""
    full, weights = capacity.limits(), np.array(capacity.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (needs > full).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    shortest = lengths.min(initial=capacity.tokens)
    left, number, n_open, made = np.zeros((1024, 3)), np.zeros(1024, np.int64), 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, best = needs[i], -1
        if n_open and (fits := np.flatnonzero((left[:n_open] >= need).all(axis=1))).size:
            if capacity.by == "norm":
                score = -((((left[fits] - need) / full) ** 2) @ weights)
            else:
                score = (left[fits] / full) @ (weights * need / full)
            best = int(fits[np.argmax(score)])
        if best < 0:
            if n_open == len(left):
                left, number = np.concatenate([left, left * 0]), np.concatenate([number, number * 0])
            best, n_open = n_open, n_open + 1
            left[best], number[best], made = full, made, made + 1
        sequence[i], offset[i] = number[best], capacity.tokens - left[best, 0]
        left[best] -= need
        if left[best, 0] < shortest or left[best, 1] < 1:
            n_open -= 1
            left[best], number[best] = left[n_open], number[n_open]
    return sequence, offset


def pack(docs: DataFrame, capacity: Capacity = Capacity(), group: int = 50_000, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every piece of every document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Documents longer than a sequence are cut into full pieces after a first,
    shorter one; all others stay whole.  Pieces are dealt at random into
    groups of about ``group``, which are packed side by side: each group mixes
    all lengths, so it leaves no more than its last few sequences part-filled.
    Null and empty texts are one end token.  Repeated rows and null ids are
    packed as rows of their own; other columns are ignored.
    """
    cuts = docs.select(F.col(doc_id).alias("doc_id"), F.explode(pieces(F.col(text), capacity.tokens, vocabulary)).alias("p"))
    placed = cuts.select("doc_id", "p.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = -(-placed.count() // group) or 1

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table["length"].to_numpy(), capacity)
        start = table["part"][0].as_py() << 40
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence + start)).append_column("offset", pa.array(offset))

    dealt = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.drop("row").schema)
    return dealt.groupBy("part").applyInArrow(place, f"{kinds}, sequence_id long, offset long")


def sequences(docs: DataFrame, placed: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids, starts``, for documents with unique ids.

    ``starts`` has the offset of each piece, where attention begins anew.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), token_ids(F.col(text), vocabulary).alias("ids"))
    cuts = placed.join(ids, "doc_id").select("sequence_id", F.struct("offset", F.slice("ids", F.col("start") + 1, F.col("length")).alias("ids")).alias("cut"))
    ordered = cuts.groupBy("sequence_id").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    return ordered.select("sequence_id", F.flatten("cuts.ids").alias("ids"), F.col("cuts.offset").alias("starts"))
