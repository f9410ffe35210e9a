"""A corpus cleaning pipeline: each stage reads what the stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontaminate, packing, pii, quality, simhash
from pitwall.llm.jobs import PSEUDONYM_KEY
from pitwall.session import new_work_dir
from pitwall.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    Null and empty texts, and those under 20 words, go; texts in scripts without spaces are measured by their letters.
    """
    return docs.where(quality.quality(F.col("text"), unspaced=True)["kept"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id.

    Rows that repeat an id are told apart by their text: a unique text stays whatever else
    has its id, and of rows equal in both one stays.  Rows without an id stay as they are.
    """
    text = F.xxhash64("text").alias("hash")
    known = docs.where("doc_id is not null").withColumn("key", F.struct("doc_id", text))
    groups = simhash.near_duplicates(known, doc_id="key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    kept = known.join(first, "key", "left_semi").dropDuplicates(["key"]).drop("key")
    return kept.unionByName(docs.where("doc_id is null"))


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark passages."""
    found = decontaminate.with_hits(docs, read_table(spark, folder, "benchmark"), "__found")
    return found.where(decontaminate.contaminated(F.col("__found")).eqNullSafe(False)).drop("__found")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` to match, if there is such a column."""
    text = docs.withColumn("text", pii.pseudonymised(F.col("text"), PSEUDONYM_KEY))
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else text


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where every piece of the remaining documents lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_text),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", unseen_by_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder, and return where every piece lies in the training sequences.

    The rows that each stage kept are written to ``<target>/<stage>``, with white space as ``-``; so the cleaned
    texts are at ``<target>/personal-data``.  Without a target they lie in a fresh folder below the shared one.
    """
    docs, work = read_table(spark, folder, "documents"), target or new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{work}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
