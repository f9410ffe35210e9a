"""Katz backoff language model over word pairs.

Pair and word counts are discounted by Good-Turing; what the discounts free is
spread over unseen successors in proportion to the words' own probabilities, so
that every context's probabilities sum to one.  A context seen often counts one
more sighting, so that something is free for unseen successors whatever followed it.

Documents are first gathered into blocks of coded words.  Every block asks for
the counts it needs: it sends each distinct word and pair once, with its own
training count, to the part of the table that holds it, and gets the total of
all blocks back.  Thus a word that fills a third of the corpus is still one row
per block.  Words and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitwall.llm.columns import as_bytes

#: Counts up to this one are discounted; higher ones are reliable.
RELIABLE = 5
BLOCK_TOKENS = 3_000_000
#: Distinct entries that one part of the count tables gets at most, on average.
PART_ENTRIES = 4_000_000

BEGIN, END = (xxhash.xxh64_intdigest(mark) for mark in (b"\n", b" "))  # no word holds white space
WORDS, PAIRS, CONTEXTS, TEXTS = 1, 2, 3, 4

SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
BLOCK = pa.schema(
    [
        ("block", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("held_out", pa.list_(pa.bool_())),
        ("lengths", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("often", pa.binary()),
        ("ranks", pa.binary()),
    ]
)
ENTRIES = pa.schema(
    [("kind", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("values", pa.binary()), ("texts", pa.list_(pa.struct(SCORES)))]
)
TOTALS = pa.schema(
    [("kind", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("totals", pa.binary()), ("profile", pa.list_(pa.int64())), ("texts", pa.list_(pa.struct(SCORES)))]
)


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {from_arrow_type(f.type).simpleString()}" for f in schema)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as bytes, those of equal weight side by side, compressed."""
    return zstandard.compress(np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def restore(data: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def squeeze_sorted(keys: np.ndarray) -> bytes:
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def restore_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(restore(data, "<u8"), dtype=np.uint64)


def by_frequency(often: np.ndarray) -> np.ndarray:
    return np.argsort(-often.astype(np.int64), kind="stable")


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Code the words of documents (``doc_id, held_out, text``), block by block."""
    number, ids, held, hashes, size = 0, [], [], [], 0

    def block() -> pa.RecordBatch:
        words, codes, often = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        at = (TaskContext.get().partitionId() << 24) + number
        # Ranks by frequency are mostly small numbers, which take less room than places in the list of words.
        ranks = squeeze(np.argsort(by_frequency(often))[codes].astype("<u4"))
        row = {"block": at, "ids": ids, "held_out": held, "lengths": list(map(len, hashes)), "words": squeeze_sorted(words), "often": squeeze(often.astype("<u4")), "ranks": ranks}
        return pa.RecordBatch.from_pylist([row], BLOCK)

    for batch in batches:
        for doc, out, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), as_bytes(batch["text"]), strict=True):
            words = (text or b"").lower().split()
            hashes.append(np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1))
            ids.append(doc)
            held.append(bool(out))
            size += len(words) + 1
            if size >= BLOCK_TOKENS:
                yield block()
                number, ids, held, hashes, size = number + 1, [], [], [], 0
    if ids:
        yield block()


class Block:
    """A block's tokens, their contexts and pairs."""

    def __init__(self, row: dict):
        self.block, self.ids, self.held_out = row["block"], row["ids"], np.array(row["held_out"], bool)
        lengths = np.array(row["lengths"])
        self.starts = np.cumsum(lengths) - lengths
        self.lengths = lengths
        self.words = restore_sorted(row["words"])
        self.codes = by_frequency(restore(row["often"], "<u4"))[restore(row["ranks"], "<u4")]
        self.learn = np.repeat(~self.held_out, lengths)
        self.before = np.concatenate([[len(self.words)], self.codes[:-1]])
        self.before[self.starts] = len(self.words)
        own = np.append(self.words, np.uint64(BEGIN))
        with np.errstate(over="ignore"):
            mixed = (own[self.before] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ (mixed >> np.uint64(29))) + self.words[self.codes] * np.uint64(0x165667B19E3779F9)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
        self.pairs, first, self.pair = np.unique(mixed, return_index=True, return_inverse=True)
        self.pair_context, self.pair_word = self.before[first], self.codes[first]

    def ask(self, kind: int, keys: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
        """Rows that carry sorted keys, each to the part that holds its range."""
        edges = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
        rows = []
        for part, (k, v) in enumerate(zip(np.split(keys, edges), np.split(values, edges), strict=True)):
            if len(k):
                rows.append({"kind": kind, "part": part, "block": self.block, "n": len(k), "keys": squeeze_sorted(k), "values": squeeze(v.astype("<f8"))})
        return pa.RecordBatch.from_pylist(rows, ENTRIES)

    def counts(self, parts: int) -> list[pa.RecordBatch]:
        words = np.bincount(self.codes, self.learn, len(self.words))
        pairs = np.bincount(self.pair, self.learn, len(self.pairs))
        return [self.ask(WORDS, self.words, words[:, None], parts), self.ask(PAIRS, self.pairs, pairs[:, None], parts)]


def count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """What blocks ask of the count tables."""
    for batch in batches:
        for i in range(len(batch)):
            yield from Block(batch.slice(i, 1).to_pylist()[0]).counts(parts)


def total(entries: pa.Table) -> pa.Table:
    """Sum the values of equal keys over all blocks and answer every block; rows with texts pass through.

    An answer has the totals of the keys asked for, and whether this block is
    the one that speaks for a key.  The first answer also has the part's
    profile: keys seen, their total, and how many were seen 1, 2, ... times.
    """
    if entries["kind"][0].as_py() == TEXTS:
        same = {"totals": entries["values"], "profile": pa.nulls(len(entries), TOTALS.field("profile").type)}
        return pa.Table.from_arrays([same[f] if f in same else entries[f] for f in TOTALS.names], schema=TOTALS)
    entries = entries.sort_by("block")
    keys = np.concatenate([restore_sorted(k) for k in entries["keys"].to_pylist()])
    values = np.concatenate([restore(v, "<f8") for v in entries["values"].to_pylist()]).reshape(len(keys), -1)
    known, place = np.unique(keys, return_inverse=True)
    sums = np.stack([np.bincount(place, v, len(known)) for v in values.T], axis=1)
    seen, speaker = np.flatnonzero(values[:, 0] > 0)[::-1], np.full(len(known), -1)
    speaker[place[seen]] = seen
    answers = np.concatenate([sums[place], (speaker[place] == np.arange(len(keys)))[:, None]], axis=1)
    if entries["kind"][0].as_py() == CONTEXTS:
        answers[values[:, 2] == 0] = 0  # this block doesn't need them
    often = sums[:, 0].astype(np.int64)
    profile = [int((often > 0).sum()), int(often.sum()), *np.bincount(np.minimum(often, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2].tolist()]
    ends = np.cumsum(entries["n"].to_numpy())
    rows = [
        {"kind": k, "part": p, "block": b, "n": n, "totals": squeeze(answers[end - n : end]), "profile": None if i else profile}
        for i, (k, p, b, n, end) in enumerate(zip(*(entries[c].to_pylist() for c in ("kind", "part", "block", "n")), ends.tolist(), strict=True))
    ]
    return pa.Table.from_pylist(rows, TOTALS)


@dataclass(frozen=True)
class Discounts:
    """Share of its count that an event seen r times keeps, for r up to ``RELIABLE``; index 0 is unused."""

    keep: tuple[float, ...]

    @staticmethod
    def from_profile(times: list[int]) -> Discounts:
        """Good-Turing discounts from how many events were seen 1, 2, ... times.

        Where these numbers are too few to give a share between 0 and 1, half a
        sighting is taken off instead.
        """
        keep = [0.0]
        beyond = (RELIABLE + 1) * times[RELIABLE] / times[0] if times[0] else 1.0
        for r in range(1, RELIABLE + 1):
            share = ((r + 1) * times[r] / (r * times[r - 1]) - beyond) / (1 - beyond) if times[r - 1] and beyond < 1 else 0.0
            keep.append(share if 0 < share < 1 else (r - 0.5) / r)
        # Multiples of 2^-16 make short numbers, and sums of them are exact.
        return Discounts(tuple(round(k * 65536) / 65536 for k in keep))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.where(counts > RELIABLE, 1.0, np.array(self.keep)[np.minimum(counts, RELIABLE).astype(int)])


def sightings(counts: np.ndarray) -> np.ndarray:
    """What discounted counts are divided by; always more than their sum."""
    return counts + (counts > RELIABLE)


@dataclass(frozen=True)
class Model:
    """The corpus-wide numbers: words known, tokens, texts learnt from, and both discounts."""

    known: int
    tokens: int
    texts: int
    words: Discounts
    pairs: Discounts
    kept: float

    def word_chance(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by count; all unknown words together are one event."""
        whole = float(sightings(np.array(self.tokens)))
        return np.where(counts > 0, self.words(counts), whole - self.kept) / whole if self.tokens else np.ones(len(counts))


def answers(table: pa.Table, kind: int, width: int) -> np.ndarray:
    rows = sorted((r for r in table.select(["kind", "part", "totals"]).to_pylist() if r["kind"] == kind), key=lambda r: r["part"])
    return np.concatenate([restore(r["totals"], "<f8").reshape(-1, width) for r in rows])


def look_up(model: Model, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a block's texts as far as its counts go, and ask for what unseen pairs need.

    Every context gets this block's share of two sums over its seen successors:
    their discounted counts and their own probabilities.
    """

    def ask(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        own = Block(blocks.to_pylist()[0])
        words, pairs = answers(totals, WORDS, 2)[:, 0], answers(totals, PAIRS, 2)
        context, size = own.pair_context, len(own.words) + 1
        times = np.append(words, model.texts)
        times[np.searchsorted(own.words, np.uint64(END))] = 0  # nothing follows the end
        whole, chance, seen = sightings(times), model.word_chance(words), pairs[:, 0] > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            log = np.log10(np.where(seen, model.pairs(pairs[:, 0]) / whole[context], chance[own.pair_word]))
        plain = np.log10((words + 0.1) / (model.tokens + 0.1 * (model.known + 1)))
        known = np.add.reduceat((words > 0)[own.codes].astype(np.int64), own.starts)
        sums = [np.add.reduceat(x, own.starts).tolist() for x in (plain[own.codes], log[own.pair])]
        texts = [dict(zip(SCORES.names, row, strict=True)) for row in zip(own.ids, own.held_out.tolist(), own.lengths.tolist(), known.tolist(), *sums, strict=True)]

        keys = np.append(own.words, np.uint64(BEGIN))
        order = np.argsort(keys, kind="stable")
        place = np.argsort(order)
        backed_off = np.flatnonzero((~seen & (times[context] > 0))[own.pair])
        text = np.searchsorted(own.starts, backed_off, "right") - 1
        open_contexts = own.before[backed_off]
        steps = np.stack([text, place[open_contexts], whole[open_contexts]], axis=1)

        mine = pairs[:, 1] > 0
        kept = np.bincount(context[mine], model.pairs(pairs[mine, 0]), size)
        # Short numbers again: whole multiples of 2^-40.
        followed = np.round(np.bincount(context[mine], chance[own.pair_word[mine]], size) * 2.0**40) / 2.0**40
        wanted = np.bincount(open_contexts, minlength=size) > 0
        entries = own.ask(CONTEXTS, keys[order], np.stack([kept, followed, wanted], axis=1)[order], parts)
        row = {"kind": TEXTS, "part": own.block, "block": own.block, "n": len(steps), "values": squeeze(steps.astype("<f8")), "texts": texts}
        return pa.Table.from_batches([entries, pa.RecordBatch.from_pylist([row], ENTRIES)])

    return ask


def back_off(table: pa.Table) -> pa.Table:
    """Add the backoff weights of unseen pairs to a block's scores."""
    own = next(r for r in table.to_pylist() if r["kind"] == TEXTS)
    text, place, whole = restore(own["totals"], "<f8").reshape(-1, 3).T
    sums = answers(table, CONTEXTS, 4)[place.astype(int)]
    weights = np.log10((1 - sums[:, 0] / whole) / (1 - sums[:, 1]))
    scores = pa.Table.from_pylist(own["texts"], SCORES)
    more = np.bincount(text.astype(int), weights, len(scores))
    return scores.set_column(5, "score", pa.array(scores["score"].to_numpy() + more))


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the documents that aren't held out and score all of them.

    Returns ``doc_id, held_out, n_tokens, n_known, base_score, score,
    train_tokens``.  ASCII letters are lower-cased, words are separated by ASCII
    white space, and every text ends with an end token; null and empty texts
    are that token alone.  ``score`` is the model's log10 probability of the
    text, ``base_score`` that of smoothed word counts.  If nothing is learnt,
    every token has probability one.  A null ``held_out`` counts as false;
    repeated rows and null ids are scored as rows of their own.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    spark = docs.sparkSession
    blocks = rows.mapInArrow(gather, ddl(BLOCK)).checkpoint()
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    size, n_blocks, texts = blocks.agg(F.sum(tokens), F.count("*"), F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()
    if not n_blocks:
        return spark.createDataFrame([], ddl(SCORES) + ", train_tokens long")
    parts = max(-(-size // PART_ENTRIES), min(n_blocks, 8))

    asked = blocks.mapInArrow(lambda batches: count(batches, parts), ddl(ENTRIES))
    counted = asked.groupBy("kind", "part").applyInArrow(total, ddl(TOTALS)).checkpoint()
    profiles = counted.where("profile is not null").select("kind", F.posexplode("profile")).groupBy("kind", "pos").agg(F.sum("col")).collect()
    profile = {(k, i): n for k, i, n in profiles}
    word, pair = ([profile[k, i] for i in range(RELIABLE + 3)] for k in (WORDS, PAIRS))
    few, discounts = np.arange(1, RELIABLE + 1), Discounts.from_profile(word[2:])
    seen_few = np.array(word[2 : RELIABLE + 2])
    kept = float(word[1] - (few * seen_few).sum() + (discounts(few.astype(float)) * seen_few).sum())
    model = Model(word[0], word[1], texts, discounts, Discounts.from_profile(pair[2:]), kept)

    looked_up = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(look_up(model, parts), ddl(ENTRIES))
    answered = looked_up.groupBy("kind", "part").applyInArrow(total, ddl(TOTALS))
    return answered.groupBy("block").applyInArrow(back_off, ddl(SCORES)).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
