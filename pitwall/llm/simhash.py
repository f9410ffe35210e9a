"""SimHash near-duplicates found with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
link when they differ in at most ``radius`` bits.  Candidates come from
2^(radius+1) - 1 tables, each keyed by the bits under one mask.  The masks are
built so that any two fingerprints within the radius agree under at least one
of them: each bit position carries a non-zero vector of radius+1 bits, and mask
v holds the positions whose vector has an odd overlap with v.  At most
``radius`` differing positions span a space of at most that dimension, so some
v is orthogonal to all of them and its mask covers none of the differences.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import text_function
from pitwall.llm.components import smallest_reachable

BITS = 64
SHINGLE = 4
RADIUS = 4
SEED = 42


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one misses any ``radius`` chosen bit positions."""
    vectors = [1 + i % ((1 << (radius + 1)) - 1) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]


def fingerprinter(shingle: int) -> Callable[[bytes | None], int]:
    digest = xxhash.xxh64_intdigest

    def of(text: bytes | None) -> int:
        words = (text or b"").lower().split()
        if not words:
            return 0
        line = b" ".join(words)
        if len(words) <= shingle:
            return signed(digest(line, SEED))
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)  # where the next word starts
        starts, ends = [0, *after[:-shingle].tolist()], (after[shingle - 1 :] - 1).tolist()
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends, strict=True)), "<u8", len(ends))
        ones = np.zeros(BITS, np.int64)
        for i in range(0, len(hashes), 65536):
            ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)

    return of


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit fingerprint of a text as a signed number.

    ASCII letters are lower-cased, words are separated by ASCII white space.  A
    bit is 1 if it is set in over half the XXH64 hashes of the text's shingles,
    repeats included.  Fewer words than a shingle make one shingle; a text
    without words, or null, gets 0.
    """
    return text_function(lambda: fingerprinter(shingle), pa.int64())(text)


def links(prints: DataFrame, radius: int = RADIUS, hot: int = 1000) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp`` that keep every group within the radius connected.

    Buckets of two are compared in the counting aggregate itself, those of up
    to ``hot`` members by a join.  Members of fuller buckets are not compared
    pair by pair: each one sends itself to all values within radius/2 bits,
    and those who meet at a value link to the smallest of them.  Any two within the
    radius meet at some value between them, so no link is lost and the work
    grows with the number of members.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key")) for i, m in enumerate(covering_masks(radius))])
    entries = prints.select("fp", F.explode(tables).alias("at")).select("fp", "at.table", "at.key")
    buckets = entries.groupBy("table", "key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1").checkpoint()
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    pairs = buckets.where("n = 2").where(near).select("a", "b")
    members = entries.join(buckets.where("n > 2").select("table", "key", "n"), ["table", "key"]).checkpoint()
    few = members.where(F.col("n") <= hot)
    met = few.select("table", "key", F.col("fp").alias("a")).join(few.select("table", "key", F.col("fp").alias("b")), ["table", "key"])
    found = pairs.unionByName(met.where(F.col("a") < F.col("b")).where(near).select("a", "b"))
    many = members.where(F.col("n") > hot).select("fp").distinct()
    if not many.isEmpty():
        found = found.unionByName(ball_links(many, radius))
    return found.distinct()


def ball_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints ``fp`` that meet at a value within radius/2 bits of both."""
    flips = [0]
    for _ in range(radius // 2):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(BITS)} | set(flips))
    values = F.explode(F.array(*[F.lit(signed(f)) for f in flips])).alias("flip")
    sent = prints.select("fp", values).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
    least = sent.groupBy("at").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
    return sent.join(least, "at").where("fp <> a").select("a", F.col("fp").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, hot: int = 1000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Exact copies share a fingerprint and are folded into one
    before any comparison.  Null texts and texts without words have
    fingerprint 0 and link like any other.  A null id takes part in its group
    but never names it, so a group of null ids only has a null component.
    Repeated rows each get a result; other columns are ignored.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = smallest_reachable(links(classes.select("fp"), radius, hot))
    placed = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    of_print = placed.select("fp", "root").join(named, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
