"""Toxicity scores from a small convolutional text classifier.

A word's embedding is a weighted mean of those of its hashed pieces (the word, its
beginnings and its 4- and 5-byte parts), so inflected and unseen forms resemble the
words they come from.  Pieces that tell toxic texts from others weigh most, so that
one telling stem isn't lost among the many parts of a long word.  Filters over one,
two and three words slide along the text, the strongest responses of each are kept,
and a logistic layer turns these into a score.  Spark's tasks learn from all labelled texts side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.columns import as_bytes, texts_function
from pitwall.llm.decontaminate import words_of

WIDTHS = (1, 2, 3)
FILTERS = 4
SLOTS = sum(WIDTHS)  # one for each place under a filter of each width
BUCKETS = 1 << 20
HASH_BASE = 0x9E3779B97F4A7C15
DIMENSIONS = 8
#: Bytes of the longest word beginning that is a piece of its own.
LONGEST_BEGINNING = 10
#: Responses of a filter that count in a text.
STRONGEST = 3
#: Sightings of a piece in one text that count as evidence.
MOST_SIGHTINGS = 3
#: Sightings that every piece is given beforehand, in the proportion of the labels.
PRIOR = 30
#: Log-odds beyond which a piece tells no more, so that stems of a language with few toxic texts speak as loud as others.
MOST_TELLING = 0.7
#: Response from which a filter speaks up before training.
NOTICED = 0.5
#: Texts whose words are looked up together.
TOGETHER = 256
#: For every slot, the number of its filter's width and its place under the filter.
SLOT_GROUP = np.repeat(np.arange(len(WIDTHS)), WIDTHS)
SLOT_PLACE = np.concatenate([np.arange(width) for width in WIDTHS])
#: Labelled texts that a task learns from at a time.
PORTION = 2000
#: Labels that are sent to the texts; if there are more, texts and labels are shuffled to meet.
MOST_SENT = 5_000_000
#: Rows of a table that are added up together.
BLOCK = 4096
#: Changes travel as whole numbers of this part of one.
STEPS_IN_ONE = 1 << 20
#: Words whose responses a task remembers at a time.
REMEMBERED = 200_000


def numbering() -> defaultdict[bytes, int]:
    """Numbers words from 0 as they are looked up."""
    return defaultdict(count().__next__)


def numbered(words: list[bytes], known: defaultdict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def pieces(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of words and their parts, word by word, and how many each word has."""
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    # A polynomial hash of the bytes before every place gives that of any part by one subtraction.
    powers, inverses = (np.cumprod(np.full(len(data), base, np.uint64)) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers)])
    fours, fives = np.maximum(lengths - 3, 0), np.maximum(lengths - 4, 0)
    beginnings = np.clip(lengths - 6, 0, LONGEST_BEGINNING - 4)
    sizes = fours + fives + beginnings + ((lengths < 4) | (lengths > 5))
    owner = np.repeat(np.arange(len(words)), sizes)
    nth = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    five = nth - fours[owner]
    beginning = five - fives[owner]
    start = np.where(five < 0, nth, np.where(beginning < 0, five, 0))
    size = np.where(five < 0, 4, np.where(beginning < 0, 5, np.where(beginning < beginnings[owner], beginning + 6, lengths[owner])))
    start += (np.cumsum(lengths) - lengths)[owner]
    hashes = (before[start + size] - before[start]) * inverses[start]
    return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(HASH_BASE) >> np.uint64(44)).astype(np.int64), sizes


@dataclass
class Model:
    """Embeddings and their weights by bucket, filter weights ``[slot, dimension, filter]`` and the output layer."""

    embeddings: np.ndarray
    weights: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float
    importance: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)


def pooled(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the strongest responses of every filter and where they begin, from ``[word, slot, filter]``.

    Several places have to speak for a filter, so one chance find in a long text
    doesn't decide.  Words before and after the text respond with 0, so every text has room for every filter.
    """
    n = len(responses) + 2 * STRONGEST
    padded = np.zeros((SLOTS, FILTERS, n), np.float32)
    padded[:, :, STRONGEST : n - STRONGEST] = responses.transpose(1, 2, 0)
    total, slot = np.full((len(WIDTHS), FILTERS, n), -np.inf, np.float32), 0
    for group, width in enumerate(WIDTHS):
        places = n - width + 1
        total[group, :, :places] = padded[slot, :, :places]
        for j in range(1, width):
            total[group, :, :places] += padded[slot + j, :, j : places + j]
        slot += width
    total = total.reshape(-1, n)
    at = np.argpartition(total, -STRONGEST)[:, -STRONGEST:]
    return np.take_along_axis(total, at, 1).mean(1), at - STRONGEST


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def scorer(model: Model) -> Callable[[bytes | None], float]:
    """A function that scores one text; it remembers how words respond."""
    score = batch_scorer(model)
    return lambda text: next(score([text]))


def batch_scorer(model: Model) -> Callable[[list[bytes | None]], Iterator[float]]:
    """A function that scores texts; new words are looked up for a few texts together."""
    flat = model.filters.transpose(1, 0, 2).reshape(DIMENSIONS, -1)
    weighted = np.column_stack([model.embeddings * model.weights[:, None], model.weights])
    known: defaultdict[bytes, int] = numbering()
    table = np.zeros((1024, SLOTS, FILTERS), np.float32)

    def score(texts: list[bytes | None]) -> Iterator[float]:
        nonlocal known, table
        for at in range(0, len(texts), TOGETHER):
            if len(known) > REMEMBERED:
                known = numbering()
            base = len(known)
            numbers = [numbered(words_of(text), known) for text in texts[at : at + TOGETHER]]
            if len(known) > base:
                places, sizes = pieces(list(islice(reversed(known), len(known) - base))[::-1])
                sums = np.add.reduceat(weighted[places], np.cumsum(sizes) - sizes)
                if len(known) > len(table):
                    table = np.concatenate([table, np.zeros((len(known), SLOTS, FILTERS), np.float32)])
                table[base : len(known)] = (sums[:, :-1] / sums[:, -1:] @ flat).reshape(-1, SLOTS, FILTERS)
            for words in numbers:
                best, _ = pooled(table[words])
                yield sigmoid(np.maximum(best + model.shift, 0) @ model.output + model.bias)

    return score


class Coded:
    """Texts as the numbers of their words, and the pieces of these words."""

    def __init__(self, texts: Iterable[bytes | None]):
        known = numbering()
        self.texts = [numbered(words_of(t), known) for t in texts]
        self.places, self.sizes = pieces(list(known)) if known else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def pieces(self, words: np.ndarray) -> np.ndarray:
        """The pieces of some words, one word after the other."""
        sizes = self.sizes[words]
        return self.places[np.repeat(self.starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def evidence(texts: Iterable[bytes | None], toxic: np.ndarray) -> np.ndarray:
    """Sightings of every bucket in clean and in toxic texts; the last row counts the texts."""
    seen = np.zeros((BUCKETS + 1, 2), np.int64)
    coded = Coded(texts)
    for words, label in zip(coded.texts, toxic.astype(int).tolist(), strict=True):
        seen[BUCKETS, label] += 1
        if len(words):
            found, times = np.unique(coded.pieces(words), return_counts=True)
            seen[found, label] += np.minimum(times, MOST_SIGHTINGS)
    return seen


def start(seen: np.ndarray, rng: np.random.Generator) -> Model:
    """A model whose first dimension holds how much a bucket speaks for toxic texts, the rest noise.

    Evidence from a few texts counts little, so that chance finds in long texts don't add up.
    A bucket weighs by the square of what it tells.
    """
    texts = seen[BUCKETS].astype(float)
    expected = PRIOR * (texts + 1) / (texts.sum() + 2)
    rate = np.log((seen[:BUCKETS] + expected) / expected)
    embeddings = np.empty((BUCKETS, DIMENSIONS), np.float32)
    for part in np.split(embeddings, 64):
        part[:] = rng.normal(0, 0.01, part.shape)
    embeddings[:, 0] = np.clip(rate[:, 1] - rate[:, 0], -MOST_TELLING, MOST_TELLING)
    weights = (embeddings[:, 0] ** 2 + 0.01).astype(np.float32)
    filters = rng.normal(0, 0.05, (SLOTS, DIMENSIONS, FILTERS)).astype(np.float32)
    slot = 0
    for width in WIDTHS:
        filters[slot : slot + width, 0] += 1 / width
        slot += width
    # Toxic texts weigh a quarter of the total, however rare they are.
    importance = np.minimum(4.0, np.array([0.75, 0.25]) * texts.sum() / np.maximum(1, texts))
    n = len(WIDTHS) * FILTERS
    return Model(embeddings, weights, filters, np.full(n, -NOTICED, np.float32), np.full(n, 0.2, np.float32), -1.5, importance)


def learn(model: Model, texts: Iterable[bytes | None], toxic: np.ndarray, rng: np.random.Generator, epochs: int = 3, rate: float = 0.05) -> None:
    """Improve a model by gradient descent, text by text.

    Only the words under each filter's strongest responses take part in a step.
    The embeddings of words are looked up, and changed, for a few texts together.
    """
    coded = Coded(texts)
    with_words = np.array([i for i, words in enumerate(coded.texts) if len(words)], np.int64)
    for epoch in range(epochs):
        order = rng.permutation(with_words)
        for at in range(0, len(order), TOGETHER):
            own = order[at : at + TOGETHER].tolist()
            used, places = np.unique(np.concatenate([coded.texts[i] for i in own]), return_inverse=True)
            sizes, found = coded.sizes[used], coded.pieces(used)
            starts, shares = np.cumsum(sizes) - sizes, model.weights[found]
            shares /= np.repeat(np.add.reduceat(shares, starts), sizes)
            vectors = np.add.reduceat(model.embeddings[found] * shares[:, None], starts)
            changes = np.zeros_like(vectors)
            ends = np.cumsum([len(coded.texts[i]) for i in own])
            for i, words in zip(own, np.split(places, ends[:-1]), strict=True):
                descend(model, vectors, words, bool(toxic[i]), rate / (1 + epoch), changes)
            changed = changes.any(1)
            of_changed = np.repeat(changed, sizes)
            np.subtract.at(model.embeddings, found[of_changed], np.repeat(changes[changed], sizes[changed], 0) * shares[of_changed, None])


def descend(model: Model, vectors: np.ndarray, words: np.ndarray, toxic: bool, step: float, changes: np.ndarray) -> None:
    """One step for one text; what its words' embeddings lose is added to ``changes``."""
    flat = model.filters.transpose(1, 0, 2).reshape(DIMENSIONS, -1)
    best, where = pooled((vectors[words] @ flat).reshape(-1, SLOTS, FILTERS))
    active = np.maximum(best + model.shift, 0)
    wrong = model.importance[int(toxic)] * (sigmoid(active @ model.output + model.bias) - toxic)
    if abs(wrong) < 0.01:
        return
    back = step * wrong * model.output * (best + model.shift > 0)
    model.output = np.maximum(model.output - step * wrong * active / (1 + active @ active), 0.02)
    model.bias -= step * wrong
    model.shift -= back
    # By slot, filter and strong response: the word under it.
    at = where.reshape(len(WIDTHS), FILTERS, STRONGEST)[SLOT_GROUP] + SLOT_PLACE[:, None, None]
    slot, own, nth = np.nonzero((at >= 0) & (at < len(words)) & (back.reshape(len(WIDTHS), FILTERS)[SLOT_GROUP] != 0)[:, :, None])
    under = words[at[slot, own, nth]]
    change = back[SLOT_GROUP[slot] * FILTERS + own, None] / STRONGEST
    np.add.at(changes, under, change * model.filters[slot, :, own])
    seen = vectors[under]
    np.subtract.at(model.filters.transpose(0, 2, 1), (slot, own), 0.1 * change * seen / (1 + (seen**2).sum(1, keepdims=True)))


def train(texts: Iterable[bytes | None], toxic: Iterable[int], epochs: int = 3, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit a model to texts in memory."""
    texts, labels, rng = list(texts), np.array(list(toxic), bool), np.random.default_rng(seed)
    model = start(evidence(texts, labels), rng)
    learn(model, texts, labels, rng, epochs, rate)
    return model


def flat(model: Model) -> np.ndarray:
    """All that training changes, in rows as wide as an embedding."""
    rest = np.concatenate([model.filters.ravel(), model.shift, model.output, [model.bias]]).astype(np.float32)
    return np.concatenate([model.embeddings, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])


def with_flat(model: Model, values: np.ndarray) -> Model:
    """A model with other values for all that training changes."""
    ends = np.cumsum([model.filters.size, model.shift.size, model.output.size, 1])
    filters, shift, output, bias, _ = np.split(values[BUCKETS:].ravel(), ends)
    return replace(model, embeddings=values[:BUCKETS], filters=filters.reshape(model.filters.shape), shift=shift, output=output, bias=float(bias[0]))


def blocks(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A table of whole numbers in blocks of rows, without those that hold only zeros."""
    for at in range(0, len(table), BLOCK):
        part = table[at : at + BLOCK]
        if part.any():
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int32()), "numbers": pa.array([part.astype(np.int32).tobytes()], pa.binary())})


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of one block's copies; whole numbers add up alike in any order."""
    total, block = np.zeros(1, np.int64), None
    for batch in batches:
        block = batch["block"][:1]
        for numbers in batch["numbers"]:
            total = total + np.frombuffer(numbers.as_buffer(), np.int32)
    yield pa.RecordBatch.from_pydict({"block": block, "numbers": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def summed(rows: DataFrame, table: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the integer tables that a function makes of every partition's rows."""
    schema = "block int, numbers binary"
    parts = rows.mapInArrow(lambda batches: blocks(table(batches)), schema)
    total = np.zeros(shape, np.float32)
    for block, numbers in parts.groupBy("block").applyInArrow(add_blocks, schema).toLocalIterator():
        total[block : block + BLOCK] = np.frombuffer(numbers, np.float32).reshape(-1, shape[1])
    return total


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes | None], np.ndarray]]:
    """Texts and labels, some thousand at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, PORTION):
            part = batch.slice(at, PORTION)
            yield as_bytes(part["text"]), part["toxic"].to_numpy(zero_copy_only=False).astype(bool)


def fit(docs: DataFrame, labels: DataFrame, default: float = 0.3) -> Model:
    """Train on all labelled texts and calibrate a threshold for every language.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, toxic``.  Four
    fifths of the labelled texts, by a hash of their ids, train the model, the
    rest set the thresholds.  Every task counts its texts' pieces; from the sums
    comes a first model, which every task then improves on its own texts.  The
    changes of each embedding are averaged over the tasks that made some.  Only
    tables of a fixed size leave the tasks.  Rows without an id or a label are
    left out; a language without both labels, or null, has the default
    threshold.  Without any labelled rows every text scores the same low value.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    if known.count() <= MOST_SENT:
        known = F.broadcast(known)
    labelled = docs.select("doc_id", "text", "lang").join(known, "doc_id")
    for_thresholds = F.pmod(F.xxhash64("doc_id", F.lit("thresholds")), F.lit(5)) == 4
    learnt = labelled.where(~for_thresholds).select("text", "toxic")

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros((BUCKETS + 1, 2), np.int64)
        for texts, toxic in portions(batches):
            seen += evidence(texts, toxic)
        return seen

    first = start(summed(learnt, count_pieces, (BUCKETS + 1, 2)), np.random.default_rng(7))
    sent = spark.sparkContext.broadcast(first)
    values = flat(first)
    first = with_flat(first, values)

    def improve(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model, rng = with_flat(sent.value, flat(sent.value)), np.random.default_rng(7)
        for texts, toxic in portions(batches):
            learn(model, texts, toxic, rng)
        changes = flat(model)
        changes -= flat(sent.value)
        changes *= STEPS_IN_ONE
        np.rint(changes, out=changes)
        return np.column_stack([changes, changes.any(1)])

    changes = summed(learnt, improve, (len(values), DIMENSIONS + 1))
    sent.destroy()
    changes[:, :-1] /= np.maximum(1, changes[:, -1:]) * STEPS_IN_ONE
    values += changes[:, :-1]
    del changes
    model = with_flat(first, values)
    return replace(model, thresholds=thresholds(labelled.where(for_thresholds), model))


def thresholds(labelled: DataFrame, model: Model) -> dict[str, float]:
    """For every language with both labels, the threshold with the best F1, halfway to the next lower score.

    Scores are told apart to four decimals, so a language has a bounded number of them.
    """
    sent = labelled.sparkSession.sparkContext.broadcast(model)
    scores = labelled.where("lang is not null").select("lang", "toxic", F.floor(scored(F.col("text"), sent) * 10_000).alias("score"))
    counts = scores.groupBy("lang", "score").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    language = Window.partitionBy("lang")
    down = language.orderBy(F.desc("score"))
    found = counts.select(
        "lang",
        "score",
        F.sum("toxic").over(down).alias("hits"),
        F.sum("n").over(down).alias("found"),
        F.sum("toxic").over(language).alias("toxic"),
        F.sum("n").over(language).alias("n"),
        ((F.col("score") + F.coalesce(F.lead("score").over(down) + 1, F.lit(0))) / 20_000).alias("threshold"),
    )
    f1 = 2 * F.col("hits") / (F.col("found") + F.col("toxic"))
    best = found.where("toxic > 0 and toxic < n").groupBy("lang").agg(F.max_by("threshold", F.struct(f1, "score")))
    chosen = dict(map(tuple, best.collect()))
    sent.destroy()
    return chosen


def scored(text: Column, sent: Broadcast[Model]) -> Column:
    return texts_function(lambda: batch_scorer(sent.value), pa.float64())(text)


def toxicity(text: Column, model: Model) -> Column:
    """A text's score from 0 to 1; null and empty texts get that of a text without words.

    The model has a fixed size of about 38 MB, whatever it was trained on.
    """
    return scored(text, SparkSession.active().sparkContext.broadcast(model))


def threshold(lang: Column, model: Model, default: float = 0.3) -> Column:
    """The calibrated threshold of a language."""
    chosen = F.lit(default)
    for name, value in sorted(model.thresholds.items()):
        chosen = F.when(lang == name, F.lit(value)).otherwise(chosen)
    return chosen
