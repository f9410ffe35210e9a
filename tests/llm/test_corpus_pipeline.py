import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    """Made-up prose that compresses like real text."""
    rng = random.Random(seed)
    syllables = [a + b + c for a in "bdfklmnprstv" for b in "aeiou" for c in ("", "n", "r", "s")]
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_quality_stage(spark):
    chinese = "清晨的阳光照在古老的城墙上，街边的小店陆续打开了门。卖豆浆的老人一边招呼客人，一边擦着桌子。学生们背着书包匆匆走过。"
    docs = docs_of(spark, [(1, prose(1)), (2, None), (3, ""), (4, "too short"), (5, chinese), (6, "same words here " * 200), (None, prose(2))])
    kept = corpus_pipeline.good_text(spark, docs, "")
    assert ids(kept) == [1, 5, None] and kept.columns == docs.columns


def test_near_duplicate_stage_keeps_unique_texts(spark):
    # Id 7 stands for a copy of text 3 and for a text of its own.
    rows = [(3, prose(3)), (7, prose(3)), (7, prose(4)), (8, prose(5)), (8, prose(5)), (None, prose(3)), (None, None)]
    kept = corpus_pipeline.one_of_each_group(spark, docs_of(spark, rows), "").collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept if r["doc_id"]), key=str) == [(3, prose(3)), (7, prose(4)), (8, prose(5))]
    assert len(kept) == 5


def test_whole_run(spark, scratch):
    passage = prose(9, 40)
    texts = [(1, prose(1)), (2, prose(1)), (3, f"{prose(2)} {passage}"), (4, f"{prose(6)} Mail jane.doe@example.com"), (5, "short")]
    docs_of(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    places = corpus_pipeline.run(spark, scratch, f"{scratch}/out")
    assert sorted({r["doc_id"] for r in places.collect()}) == [1, 4]
    cleaned = {r["doc_id"]: r for r in spark.read.parquet(f"{scratch}/out/personal-data").collect()}
    assert cleaned[1]["text"] == prose(1) and "jane.doe" not in cleaned[4]["text"] and cleaned[4]["n_chars"] == len(cleaned[4]["text"])
