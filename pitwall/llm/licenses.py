"""Licence notices in texts, also misspelt ones.

A notice may differ from its stored form by a few edits.  Cut into one piece
more than these edits, at least one piece must still stand in the text exactly
(the pigeonhole principle).  One Aho-Corasick automaton finds the pieces of all
notices in one scan; around each, the ``regex`` library then looks for the
whole notice with bounded errors and gives its edits and place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column

from pitwall.llm.columns import text_function
from pitwall.llm.decontaminate import NORMAL, WORD, characters

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Short notices by the licence they declare, as lower-case words.
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license"),
    ("apache", "spdx license identifier apache 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "spdx license identifier bsd"),
    ("bsd", "under the bsd license"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "cc0 1 0 universal"),
    ("epl", "eclipse public license"),
    ("gpl", "gnu general public license"),
    ("gpl", "spdx license identifier gpl"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "released under the mit license"),
    ("mit", "spdx license identifier mit"),
    ("mit", "the mit license"),
    ("mpl", "mozilla public license"),
    ("reserved", "all rights reserved"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)
#: One edit is allowed for so many characters of a notice, up to a limit.
CHARACTERS_PER_EDIT = 10
MOST_EDITS = 3
#: Words up to this length must stand unchanged: one edit can make another word of them.
FIXED_WORD = 3

NOTICE = pa.struct([("label", pa.string()), ("edits", pa.int64()), ("first_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("places", pa.list_(PLACE)), ("notices", pa.list_(NOTICE)), ("score", pa.float64())])


def edits_allowed(notice: str) -> int:
    return min(MOST_EDITS, len(notice) // CHARACTERS_PER_EDIT)


def pieces(notice: str) -> list[tuple[int, str]]:
    """The notice cut into one piece more than the edits allowed, each with its offset."""
    n = edits_allowed(notice) + 1
    cuts = [len(notice) * i // n for i in range(n + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


def fuzzy_search(notices: tuple[tuple[str, str], ...]) -> Callable[[str], list[tuple[str, int, int, int]]]:
    """A function that finds notices in a text of words, each between two spaces: ``(label, edits, start, end)``.

    Notices that lie within another one found are left out.
    """
    seeds: dict[str, list[tuple[int, int]]] = {}
    for i, (_, notice) in enumerate(notices):
        for offset, piece in pieces(notice):
            seeds.setdefault(piece, []).append((i, offset))
    automaton = ahocorasick.Automaton()
    for piece, owners in seeds.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    whole = [regex.compile(f"(?<= )(?:{notice}){{e<={edits_allowed(notice)}}}(?= )", regex.BESTMATCH) for _, notice in notices]
    fixed = [{w for w in notice.split() if len(w) <= FIXED_WORD} for _, notice in notices]

    def search(text: str) -> list[tuple[str, int, int, int]]:
        found: dict[tuple[int, int, int], int] = {}
        done = [0] * len(notices)
        for last, (size, owners) in automaton.iter(text) if seeds else ():
            for i, offset in owners:
                start, slack = last + 1 - size - offset, edits_allowed(notices[i][1]) + 1
                if start + len(notices[i][1]) <= done[i]:
                    continue
                match = whole[i].search(text, max(0, start - slack), start + len(notices[i][1]) + slack)
                if match and fixed[i] <= set(match[0].split()):
                    found[i, *match.span()] = sum(match.fuzzy_counts)
                    done[i] = match.end()
        reach, out = 0, []
        for (i, start, end), edits in sorted(found.items(), key=lambda f: (f[0][1], -f[0][2], f[1])):
            if end > reach:
                out.append((notices[i][0], edits, start, end))
                reach = end
        return out

    return search


def scanner(phrases: dict[str, str], notices: tuple[tuple[str, str], ...]) -> Callable[[bytes | None], dict]:
    search = fuzzy_search(notices)

    def scan(text: bytes | None) -> dict:
        words = (text or b"").translate(NORMAL).split()
        joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
        spaces: list[int] = []

        def word_at(place: int) -> int:
            if not spaces:
                spaces.extend(i for i, c in enumerate(joined) if c == " ")
            return bisect_left(spaces, place) - 1

        places = []
        for phrase, label in phrases.items():
            at = joined.find(f" {phrase} ")
            while at >= 0:
                places.append({"label": label, "first_word": word_at(at + 1)})
                at = joined.find(f" {phrase} ", at + 1)
        found = search(joined)
        spans = [m.span() for m in WORD.finditer(text)] if found else []
        hits, score = [], float(bool(places))
        for label, edits, start, end in found:
            first, last = word_at(start), word_at(end)
            hits.append({"label": label, "edits": edits, "first_word": first, "start": characters(text[: spans[first][0]]), "end": characters(text[: spans[last][1]])})
            score = max(score, 1 - edits / (end - start))
        return {"n_words": len(words), "places": places, "notices": hits, "score": score}

    return scan


def license_notices(text: Column, phrases: dict[str, str] | None = None, notices: tuple[tuple[str, str], ...] = NOTICES) -> Column:
    """Licence phrases and notices of a text: ``n_words, places, notices, score``.

    Words are runs of letters and digits, in lower case for ASCII.  ``places`` has every place where a
    phrase's words stand together.  ``notices`` has the notices found with their edits, first word and
    characters in the original text; one that lies within another is left out.  ``score`` is 1 for an exact
    phrase or notice, less by the share of edited characters for others, and 0 if there is nothing.

    Null and empty texts have no words.  A notice counts every time it occurs.
    """
    exact = PHRASES if phrases is None else phrases
    return text_function(lambda: scanner(exact, notices), FOUND)(text)
