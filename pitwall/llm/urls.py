"""URL filter: host and path rules, then a weighted vocabulary.

One Aho-Corasick automaton finds all terms of the vocabulary in a URL.  A term
counts if no letter touches it.  Every distinct term adds its weight once; a
strict term reaches the limit alone, a soft one with any other term.  Vague terms,
which ordinary pages use as well, reach it only four together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from pitwall.llm.columns import text_function

# Terms of English, German, French and Spanish URLs, written without accents.
STRICT = ("porn", "porno", "pornos", "xxx", "hentai", "camgirl", "camgirls", "escorts", "milf", "milfs", "gangbang", "blowjob", "blowjobs")
STRICT += ("ficken", "sexfilme", "sexkontakte", "huren", "baise", "salopes", "putas", "follar", "follando")
SOFT = ("bet", "bets", "betting", "casino", "casinos", "gambling", "jackpot", "jackpots", "poker", "slots", "roulette", "blackjack")
SOFT += ("cialis", "viagra", "levitra", "pills", "erotic", "escort", "nude", "nudes", "sex", "sexy", "keygen", "torrent", "torrents", "warez", "payday")
SOFT += ("wetten", "sportwetten", "spielautomaten", "gluecksspiel", "potenzmittel", "erotik", "nackt", "nackte")
SOFT += ("sexe", "erotique", "nue", "nues", "bookmaker", "bookmakers", "sexo", "erotico", "desnuda", "desnudas", "apuestas", "tragaperras")
VAGUE = ("adult", "adults", "bonus", "cheap", "crack", "dating", "free", "hot", "loans", "pharmacy", "serial", "webcam", "win")
VAGUE += ("kostenlos", "gratis", "kredite", "apotheke", "gratuit", "gratuits", "rencontres", "pharmacie", "citas", "prestamos", "farmacia")

VERDICT = pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("weight", pa.float64()), ("verdict", pa.string())])


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def vocabulary(strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, vague: tuple[str, ...] = VAGUE) -> dict[str, float]:
    """Weights by term, in lower-case ASCII; a URL is blocked at a total of 1."""
    return dict.fromkeys(vague, 0.25) | dict.fromkeys(soft, 0.75) | dict.fromkeys(strict, 1.0)


def parts(url: bytes) -> tuple[bytes, bytes]:
    """Host in lower case and path; both empty without ``://``."""
    _, mark, rest = url.partition(b"://")
    if not mark:
        return b"", b""
    rest = rest.partition(b"#")[0].partition(b"?")[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


def judge(rules: tuple[Rule, ...], weights: dict[str, float]) -> Callable[[bytes | None], dict]:
    terms = ahocorasick.Automaton()
    for term, weight in weights.items():
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    ordered = [(r.host.encode(), r.path.encode(), r.host + r.path, r.verdict) for r in longest_first]

    def weight(url: bytes) -> float:
        text = unquote_to_bytes(url).lower().decode("latin-1")

        def letter(i: int) -> bool:
            return 0 <= i < len(text) and (text[i].isalpha() or text[i] > "\x7f")

        found = {t: w for end, (t, w) in terms.iter(text) if not letter(end + 1) and not letter(end - len(t))} if weights else {}
        return sum(found.values())

    def verdict(url: bytes | None) -> dict:
        host, path = parts(url or b"")
        total = weight(url or b"")
        said = next(((name, v) for h, p, name, v in ordered if (host == h or host.endswith(b"." + h)) and path.startswith(p)), None)
        rule, decision = said or (None, "block" if total >= 1 else "allow")
        return {"host": host, "path": path, "rule": rule, "weight": total, "verdict": decision}

    def of(url: bytes | None) -> dict:
        return {k: v.decode("utf-8", "replace") if isinstance(v, bytes) else v for k, v in verdict(url).items()}

    return of


def url_verdict(url: Column, rules: tuple[Rule, ...] = (), weights: dict[str, float] | None = None) -> Column:
    """Host, path, the longest fitting rule, the vocabulary's weight and the verdict of a URL.

    The rule decides if one fits, otherwise the vocabulary.  Escaped characters
    are read as what they stand for.  A null URL, or one without ``://``, has
    an empty host and path, which no rule fits; its terms still count.
    """
    terms = vocabulary() if weights is None else weights
    return text_function(lambda: judge(rules, terms), VERDICT)(url)
