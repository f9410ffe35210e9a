"""Hard negatives: rows of other labels that score close to an anchor's positives, but below them.

Anchors meet all rows in blocks.  The first pass finds each anchor's positives.
Every positive allows negatives up to a share of its own score, and these upper
limits cut the anchor's scores into disjoint slots.  In the second pass every
block keeps the best negatives of each slot, and a ranked window, which Spark
also applies before its shuffle, keeps the best of all blocks.  A positive's
negatives are then read from its own slot and the lower ones, best first; its
lower limit ends the list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components in one block of rows or anchors: 8 MB as doubles.
BLOCK_VALUES = 1 << 20
#: Anchors whose scores with a block's rows are held at once.
CHUNK = 256
#: Greatest size of a component after scaling, so that scores fit into 64 bits.
LARGEST = 1 << 22
NO_LIMIT = (1 << 63) - 1


def whole_vectors(rows: DataFrame, anchor: Column, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id, label, x, anchor``: one row for every id with a usable vector, whose components become whole numbers."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale <= LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    found = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable)
    found = found.select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("x"), anchor.alias("anchor")).alias("row"))
    return found.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k greatest scores stand; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def meet(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor, slot, id, score``: the best k rows in every slot of every anchor.

    ``anchors`` has ``id, label, x, limits``, with the slots' upper limits in descending order.  Slot
    ``i`` holds the scores up to limit ``i`` that the next limit excludes.  Rows have the anchor's
    label or another one, and never its id.
    """

    def in_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        width = max(table["x"].combine_chunks().value_lengths().to_pylist())
        is_anchor = table["limits"].is_valid()
        asking, rows = table.filter(is_anchor), table.filter(pc.invert(is_anchor))
        ids, labels, x = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["x"], width)
        found: list[tuple] = []
        for start in range(0, len(asking), CHUNK):
            part = asking.slice(start, CHUNK)
            scores = products(matrix(part["x"], width), x)
            for anchor, label, limits, own in zip(part["id"].to_pylist(), part["label"].to_pylist(), part["limits"].to_pylist(), scores):
                fits = np.flatnonzero((labels == label) == same_label)
                fits = fits[ids[fits] != anchor]
                slots = np.searchsorted(-np.array(limits), -own[fits], side="right")
                for slot in range(1, len(limits) + 1):
                    mine = fits[slots == slot]
                    mine = mine[best(own[mine], k)]
                    found.append((np.full(len(mine), anchor), np.full(len(mine), slot), ids[mine], own[mine]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.array([], np.int64)] * 4
        return pa.table(dict(zip(("anchor", "slot", "id", "score"), columns)))

    def blocks(df: DataFrame) -> int:
        return -(-(df.agg(F.sum(F.size("x") + 1)).first()[0] or 1) // BLOCK_VALUES)

    row_blocks, anchor_blocks = blocks(vectors), blocks(anchors)

    def dealt(df: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        """Each row in its own block, once for every block on the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.expr(f"sequence(0L, {times - 1}L)")))

    rows = dealt(vectors.select("id", "label", "x", F.lit(None).cast("array<bigint>").alias("limits")), "r", row_blocks, "a", anchor_blocks)
    asking = dealt(anchors.select("id", "label", "x", "limits"), "a", anchor_blocks, "r", row_blocks)
    kept = rows.unionByName(asking).groupBy("r", "a").applyInArrow(in_block, "anchor long, slot long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The best negatives for every positive of every row that ``anchor`` selects.

    Components are multiplied by ``scale`` and rounded down; a row's score is its inner product with
    the anchor.  Higher scores come first, then smaller ids.  An anchor's positives are its first
    ``positives`` other rows of the same label.  A positive's negatives are the first ``negatives``
    rows of other labels that score ``low`` to ``high`` hundredths of its own score; a positive with a
    negative score has none.

    Rows with a null id, label, vector or component, with a component that isn't finite or that exceeds
    ``LARGEST`` after scaling, take no part.  Shorter vectors are filled with zeros.  Of rows that repeat an id
    the least counts, by label, then vector.  Without rows or anchors the result is empty.
    """
    vectors = whole_vectors(rows, anchor, vec_id, vector, label, scale).checkpoint()
    asking = vectors.where("anchor")
    first = meet(vectors, asking.withColumn("limits", F.array(F.lit(NO_LIMIT))), True, positives)
    ranked = F.sort_array(F.collect_list(F.struct("score", (-F.col("id")).alias("after"))), asc=False)
    found = first.groupBy(F.col("anchor").alias("id")).agg(ranked.alias("positives"))
    # At most so many positives a row: the limits are the greatest scores allowed.
    limits = F.transform("positives", lambda p: F.floor(p["score"] * high / F.lit(100)).cast("long"))
    found = found.withColumn("limits", limits).checkpoint()
    second = meet(vectors, asking.join(found, "id"), False, negatives)
    slots = second.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("score", (-F.col("id")).alias("after"), "slot")), asc=False).alias("rows"))
    each = found.join(slots, "id").select("id", "rows", F.posexplode("positives").alias("i", "p"))
    window = F.slice(F.filter("rows", lambda r: r["slot"] > F.col("i")), 1, negatives)
    reached = F.filter(window, lambda r: 100 * r["score"] >= low * F.col("p.score"))
    return each.select("id", "p", F.posexplode(reached).alias("rank", "n")).select(
        F.col("id").alias("anchor_id"),
        (-F.col("p.after")).alias("positive_id"),
        (F.col("rank") + 1).cast("int").alias("rank"),
        (-F.col("n.after")).alias("negative_id"),
        F.col("p.score").alias("positive_score"),
        F.col("n.score").alias("negative_score"),
    )
