"""Quality rules: word statistics and compression bands.

Running prose compresses by a factor that depends on little but its length.
Repeated or padded text compresses better, keys and encoded data compress
worse.  For this, letters of all scripts are coded alike, so that it doesn't matter
how many bytes they take in UTF-8.  A text is rejected when its ratio as a whole, or that of most of its
fixed-size chunks, lies outside the band for its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column

from pitwall.llm.columns import WHITE_SPACE, text_function

SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a character in UTF-8; all others begin one.
CONTINUATION = bytes(range(0x80, 0xC0))
#: Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and ideographs.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U00031fff]")
LEAST_WORDS = 20
WINDOW = 8

MEASURES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("ratio", pa.float64()),
        ("bad_chunks", pa.float64()),
        ("kept", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class Bands:
    """Lowest and highest compression ratio of prose by length in bytes as ``letters`` codes it.

    The defaults suit running prose; reference manuals and source code, which
    repeat themselves more, need higher upper limits.  Limits between two
    lengths are interpolated on the logarithm of the length.  Texts and chunks shorter than the first length are not judged:
    their ratio says more about the compressor's header than about them.
    """

    lengths: tuple[int, ...] = (256, 1024, 4096, 16384, 65536, 1048576)
    lowest: tuple[float, ...] = (1.10, 1.40, 1.55, 1.65, 1.70, 1.70)
    highest: tuple[float, ...] = (2.05, 2.20, 2.42, 2.58, 2.75, 3.40)
    chunk: int = 4096
    most_bad_chunks: float = 0.5
    level: int = 3


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur at least twice in the text."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    mixed = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        step = len(words) - len(mixed) + 1  # words that one value covers so far: 1, 2, 4
        mixed = mixed[:-step] * np.uint64(odd) + mixed[step:]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    # Equal hashes are only candidates; the words themselves decide.
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    windows = [tuple(words[i : i + size]) for i in starts]
    counts = Counter(windows)
    edges = np.zeros(len(words) + 1, np.int64)
    for i, w in zip(starts, windows, strict=True):
        if counts[w] > 1:
            edges[i] += 1
            edges[i + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def letters(data: bytes) -> bytes:
    """A text with about as many bytes for each letter as Latin prose has, whatever its script.

    Latin letters keep their UTF-8 bytes, letters of other alphabets become one
    byte.  Ideographs and Hangul syllables tell about as much as three letters
    and become three bytes, their digits to base 28.
    """
    if data.isascii():
        return data
    codes = np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    accented = (codes >= 0x80) & (codes < 0x250)
    wide = (codes >= 0x3400) & (codes < 0xD7A4) | (codes >= 0x20000) & (codes < 0x32000)
    sizes = 1 + accented + 2 * wide
    coded = np.repeat(np.where(codes < 128, codes, 128 + codes % 128).astype(np.uint8), sizes)
    starts = np.cumsum(sizes) - sizes
    coded[starts[accented]] = 0xC0 + codes[accented] // 64
    coded[starts[accented] + 1] = 0x80 + codes[accented] % 64
    for i, part in enumerate((784, 28, 1)):
        coded[starts[wide] + i] = 128 + codes[wide] // part % 28
    return coded.tobytes()


def enough_words(text: bytes, n_words: int, unspaced: bool) -> bool:
    """Whether a text is long enough; two letters of an unspaced script can count as a word."""
    if unspaced and n_words < LEAST_WORDS:
        n_words += len(UNSPACED.findall(text.decode("utf-8", "replace"))) // 2
    return n_words >= LEAST_WORDS


def judge(bands: Bands, unspaced: bool = False) -> Callable[[bytes | None], dict]:
    marks = np.log2(bands.lengths)
    compress = zstandard.ZstdCompressor(level=bands.level).compress

    def ratio(data: bytes) -> tuple[float, bool]:
        r = len(data) / len(compress(data))
        at = np.log2(len(data))
        return r, bool(np.interp(at, marks, bands.lowest) <= r <= np.interp(at, marks, bands.highest))

    def verdict(text: bytes) -> tuple[float | None, float | None, bool]:
        data = letters(text)
        if len(data) < bands.lengths[0]:
            return None, None, True
        whole, fits = ratio(data)
        cuts = [data[i : i + bands.chunk] for i in range(0, len(data), bands.chunk)]
        judged = [ratio(c)[1] for c in cuts if len(c) >= bands.lengths[0]]
        bad = judged.count(False) / len(judged)
        return whole, bad, fits and bad <= bands.most_bad_chunks

    def measure(text: bytes | None) -> dict:
        data = text or b""
        words = data.split()
        lines = [x for x in data.split(b"\n") if x.strip(WHITE_SPACE)]
        repeats = repeated_window_words(words)
        failed = not enough_words(data, len(words), unspaced) or 100 * repeats > 30 * len(words)
        whole, bad, good = verdict(data)
        return {
            "n_words": len(words),
            "word_chars": len(data.translate(None, WHITE_SPACE + CONTINUATION)),
            "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeats,
            "base_failed": failed,
            "ratio": whole,
            "bad_chunks": bad,
            "kept": good and not failed,
        }

    return measure


def quality(text: Column, bands: Bands = Bands(), unspaced: bool = False) -> Column:
    """Measures and verdict of a text as a struct (see ``MEASURES``).

    ``base_failed`` marks texts under 20 words and those with over 30 % of
    their words in repeated 8-word windows; ``kept`` also needs the
    compression bands to hold.  Words stand between white space; with ``unspaced``,
    texts in scripts without spaces, such as Chinese or Thai, aren't taken for short ones.  ``ratio`` and ``bad_chunks`` are null for
    texts too short to judge by compression.  A null text has no words and
    fails; rows are judged on their own, so ties and repeated rows get equal
    results, and an empty table stays empty.
    """
    return text_function(lambda: judge(bands, unspaced), MEASURES)(text)
