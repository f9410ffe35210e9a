import random
import re

from pyspark.sql import functions as F

from pitwall.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 20 or 100 * len(covered) > 30 * len(words),
    }


def test_measures_match_a_plain_count(spark):
    # Texts made up for the test: few different words, so windows and lines repeat by chance.
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "é ü\x1cx", "a b c d e f g h " * 3]
    texts += ["".join(rng.choice(["a ", "bé ", "#c\n", "d\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", quality.quality(F.col("text")).alias("q")).collect()
    for r in rows:
        want = plain(texts[r["id"]])
        assert {k: r["q"][k] for k in want} == want, texts[r["id"]]
        assert not (r["q"]["base_failed"] and r["q"]["kept"])


def test_compression_bands(spark):
    rng = random.Random(2)
    syllables = [a + b + c for a in "bdfklmnprstv" for b in "aeiou" for c in ("", "n", "r", "s")]
    prose = " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(2000))
    same = " ".join(f"{i} of many such lines like this one" for i in range(2000))
    random_text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=60)) for _ in range(300))
    got = spark.createDataFrame([("prose", prose), ("same", same), ("random", random_text)], "id string, text string")
    kept = {r["id"]: r["q"]["kept"] for r in got.select("id", quality.quality(F.col("text")).alias("q")).collect()}
    assert kept == {"prose": True, "same": False, "random": False}
    assert got.limit(0).select(quality.quality(F.col("text"))).count() == 0


def test_prose_in_other_scripts_is_kept():
    # Everyday prose written for the test.
    texts = {
        "hi":
        "भारत एक विशाल देश है जहाँ अनेक भाषाएँ बोली जाती हैं और हर प्रदेश की अपनी संस्कृति है। सुबह होते ही किसान खेतों"
        " की ओर निकल जाते हैं, जबकि शहरों में लोग दफ्तर पहुँचने के लिए बस या रेल पकड़ते हैं। बच्चे विद्यालय में गणित, इ"
        "तिहास और विज्ञान पढ़ते हैं तथा शाम को मैदान में क्रिकेट खेलते हैं। त्योहारों के दिनों में बाज़ार रोशनी से जगमग"
        "ाते हैं, मिठाइयाँ बनती हैं और परिवार एक साथ भोजन करते हैं। पहाड़ों पर बर्फ गिरती है, दक्षिण में समुद्र की लहरे"
        "ं तट से टकराती हैं, और रेगिस्तान में ऊँट धीरे-धीरे चलते हैं।",
        "zh":
        "清晨的阳光照在古老的城墙上，街边的小店陆续打开了门。卖豆浆的老人一边招呼客人，一边擦着桌子。学生们背着书包匆匆走过，讨论着昨天的考试和周末的计划。远处的山被薄雾笼罩，河面上有几只渔船慢慢移动。中午时分，天气变热，人们躲进"
        "茶馆里聊天下棋。傍晚下了一场小雨，空气变得清新，孩子们在院子里追逐嬉戏，直到母亲喊他们回家吃饭。夜里很安静，只听见虫鸣和偶尔经过的火车声。",
    }
    assert quality.letters("Añb ß".encode()) == "Añb ß".encode()
    found = {k: quality.judge(quality.Bands())(t.encode()) for k, t in texts.items()}
    assert all(r["ratio"] is not None and r["bad_chunks"] == 0 for r in found.values()), found
    assert found["hi"]["kept"] and not found["zh"]["kept"]
    # Chinese puts no spaces between words.
    assert quality.judge(quality.Bands(), unspaced=True)(texts["zh"].encode())["kept"]
    assert not quality.judge(quality.Bands(), unspaced=True)(texts["zh"][:30].encode())["kept"]
    repeated = quality.judge(quality.Bands())((texts["hi"] * 8).encode())
    assert not repeated["kept"] and repeated["bad_chunks"] == 1
