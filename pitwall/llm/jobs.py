"""One function per published query: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontaminate, filter_audit, language_model, licenses, packing, pages, pii, quality, simhash, toxicity, urls
from pitwall.sources.tables import read_table

#: Stands in for the secret key that a deployment passes to ``pii.pseudonymised``.
PSEUDONYM_KEY = "set-your-own-key"

#: Which hosts and paths are always or never taken; the longest fitting rule decides.
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def remainder(doc_id: Column, n: int) -> Column:
    """A fixed pseudo-random remainder of a document, from its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_hits(docs, read_table(spark, folder, "benchmark"), "found").select("doc_id", "found")
    items = F.array_sort(F.array_distinct(F.transform("found.hits", lambda h: h["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("found")).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", pii.pseudonymised(F.col("text"), PSEUDONYM_KEY).alias("text"), pii.n_personal(F.col("text")).alias("n_personal"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their place in 1,024-token training sequences."""
    return packing.pack(read_table(spark, folder, "documents"), packing.Capacity(tokens=1024))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = read_table(spark, folder, "pages").select("page_id", "url", pages.main_text(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return read_table(spark, folder, "pages").select("page_id", urls.url_verdict(F.col("url"), URL_RULES).alias("u")).select("page_id", "u.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from labels of three quarters of the ids."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"), toxicity.threshold(F.col("lang"), model).alias("threshold"))
    return scored.select("*", (F.col("score") >= 0.3).cast("int").alias("predicted"), (F.col("score") >= F.col("threshold")).alias("toxic_in_language"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from nine tenths of the ids."""
    return language_model.score_texts(read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 10) == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases of every document, and the licences that it declares, misspelt or not."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.license_notices(F.col("text")).alias("l"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "l.n_words",
        F.size("l.places").cast("long").alias("n_base"),
        F.array_min("l.places.first_word").alias("first_word"),
        F.array_max("l.places.first_word").alias("last_word"),
        joined(F.col("l.places.label")).alias("base_labels"),
        joined(F.concat("l.places.label", "l.notices.label")).alias("labels"),
        "l.score",
        "l.notices",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.interactions(read_table(spark, folder, "documents"), F.col("source"), filter_audit.text_filters(), "E", labels)
