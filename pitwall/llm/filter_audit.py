"""What each text filter removes, alone and after others, in every order of the filters.

Every document gets one bit for each filter that it fails.  Exact repeats fail
the repeat filter: a left-semi join on hash, exact text and smaller id finds
them, and a union adds them to the failures of the other filters.  The bit
combinations are then counted, at most ``2 ** n`` for each part of the corpus,
and all orders are worked out from these counts instead of filtering again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the copies of one text are dealt to.
SHARES = 8
#: White space between words.
SPACE = "[ \\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text; a null or empty text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def failure_bits(failures: list[Column]) -> Column:
    """Bit ``i`` is set if condition ``i`` holds; a null condition counts as false."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0]).cast("int")


def repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``doc_id, part, text, hash`` whose text also stands under a smaller id, without their text.

    Of each repeated text only the smallest id goes into the join, so copies meet that
    one row and not each other.  It goes to every share of the copies, so that no task gets them all.
    """
    share = F.pmod("doc_id", F.lit(SHARES))
    firsts = docs.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = firsts.withColumn("share", F.explode(F.expr(f"sequence(0L, {SHARES - 1}L)")))
    same = [F.col(f"d.{c}") == F.col(f"f.{c}") for c in ("hash", "text", "share")]
    return docs.withColumn("share", share).alias("d").join(firsts.alias("f"), [*same, F.col("f.first") < F.col("d.doc_id")], "left_semi").drop("text", "share")


def combinations(docs: DataFrame, part: Column, failures: list[Column], labels: DataFrame) -> DataFrame:
    """``part, combos``: how many documents fail exactly which filters, the last being the repeat filter.

    ``labels`` has ``doc_id, good, toxic``.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    judged = texts.withColumn("mask", failure_bits(failures)).drop("text").withColumn("again", F.lit(0))
    # Rows equal in id, part and hash have the same text, so the repeat filter judges them alike.
    both = judged.unionByName(repeats(texts).withColumn("again", F.lit(1)), allowMissingColumns=True)
    rows = both.groupBy("doc_id", "part", "hash").agg(F.max("mask").alias("mask"), F.count_if(F.expr("again = 0")).alias("n"), F.max("again").alias("again"))
    rows = rows.withColumn("mask", F.col("mask") + F.col("again") * (1 << len(failures)))
    known = labels.groupBy("doc_id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    by_mask = rows.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )
    return by_mask.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("combos"))


def every_order(combos: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of :func:`combinations`.

    ``names`` has one letter for each filter, in the order of the bits.
    """
    orders = F.array(*[F.lit("".join(p)) for p in permutations(names)])
    rows = combos.withColumn("filter_order", F.explode(orders)).select("*", F.posexplode(F.split("filter_order", "")).alias("before", "filter"))

    def mask_of(letters: Column) -> Column:
        return failure_bits([F.contains(letters, F.lit(name)) for name in names])

    rows = rows.withColumn("own", mask_of(F.col("filter"))).withColumn("earlier", mask_of(F.substring("filter_order", F.lit(1), F.col("before"))))

    def total(what: str) -> Column:
        return F.expr(f"aggregate(combos, 0L, (sum, c) -> sum + {what})")

    fails, gone = "c.mask & own <> 0", "c.mask & earlier <> 0"
    return rows.select(
        "part",
        "filter_order",
        (F.col("before") + 1).cast("int").alias("step"),
        total(f"if(({fails}) or ({gone}), 0, c.n)").alias("kept"),
        total(f"if(({fails}) and not ({gone}), c.n, 0)").alias("removed"),
        total(f"if(({fails}) and ({gone}), c.n, 0)").alias("redundant"),
        total("if(c.mask = own, c.n, 0)").alias("unique_fails"),
        total(f"if(({fails}) and not ({gone}), c.good, 0)").alias("good_lost"),
        total(f"if(({fails}) and not ({gone}), c.toxic, 0)").alias("toxic_lost"),
        # Each of the filters that a document fails removes it in the same number of orders.
        total(f"if({fails}, c.n * factorial({len(names)}) div bit_count(c.mask), 0)").alias("shapley"),
    )


def interactions(docs: DataFrame, part: Column, filters: dict[str, Column], repeat: str, labels: DataFrame) -> DataFrame:
    """How the filters interact in each part of ``docs``, in every order.

    ``filters`` maps one-letter names to failure conditions on the column ``text``, which is
    never null there: null texts count as empty.  ``repeat`` names the filter that fails texts
    identical to that of a smaller ``doc_id``.  ``labels`` has ``doc_id, good, toxic``; if it
    repeats an id, one true value is enough, and documents without labels are neither.

    For each part, order and step: ``kept`` and ``removed`` documents; ``redundant`` ones, which
    fail this filter but went before; ``unique_fails``, which fail no other; ``good_lost`` and
    ``toxic_lost``, removed here; and ``shapley``, what this filter removes summed over all orders.

    A null part becomes an empty string.  A null id is smaller or greater than no other.  Rows that
    repeat an id all count, and don't repeat each other.  No documents give no rows.
    """
    return every_order(combinations(docs, part, list(filters.values()), labels), "".join(filters) + repeat)


def text_filters() -> dict[str, Column]:
    """Failure conditions of common filters: short, repetitive, upper-case and symbol-laden texts."""
    text, found = F.col("text"), words(F.col("text"))
    return {
        "A": F.size(found) < 200,
        "B": 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
