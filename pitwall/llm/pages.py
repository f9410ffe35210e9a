"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block of text.  The lengths of the
text outside links are summed over sliding windows of lines.  Where the sums
surge the main text begins, where they dive it ends, and the lines between are
kept.  Markup still has a say: parts that are never content, such as menus,
leave only blank lines, or none if they show nothing, and lines inside an article
count as long ones.  Stretches too short to surge by themselves stay if they share
their parent element with the longest one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from pitwall.llm.columns import text_function

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z) | <(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)> | <(?P<end2>/?)(?P<name2>[A-Za-z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

#: Elements whose content is text for the browser, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "noframes", "xmp"}
NEVER_CONTENT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "canvas", "audio", "video"}
#: Parts of which a reader sees no text; they don't separate what stands around them.
UNSEEN = {"script", "style", "noscript", "template", "iframe", "noframes", "title", "svg", "object", "canvas", "audio", "video"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split()
)
#: Blocks within running text; the blocks in them belong to the element around them.
RUNNING = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption table thead tbody tr td th".split())
#: Words in a class, id or role that name something other than the main text.
OTHER_PARTS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo promoted recommended related respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about what a part holds.
NEUTRAL = set("area bar block body bottom box button buttons container form group inner item items left link links list outer post posts right row section slot text title top unit".split())
#: Parts of an article that a name alone doesn't remove.
BODY = set("h1 h2 h3 h4 h5 h6 p table pre code figure header".split())
#: Words beside those that speak of the page's layout instead, as in "with-sidebar".
LAYOUT = {"has", "with", "no", "without", "main", "wrapper", "layout", "content", "page"}


@dataclass(frozen=True)
class Windows:
    """Lines in a window, and the characters at which a window's sum has surged."""

    lines: int = 3
    surge: int = 80


@dataclass
class Line:
    text: str = ""
    length: int = 0
    article: bool = False
    #: Number of the element that holds the line's block beside others.
    parent: int = 0


def other_part(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element's attributes mark it as hidden or as something beside the main text.

    Inside an article all words of a name must say so: "share-prices" or "article-header" belong to it.
    """
    for key, *values in ATTRIBUTE.findall(rest):
        value = "".join(values)
        if key.lower() == "hidden" or key.lower() == "aria-hidden" and value == "true":
            return True
        for one in value.split():
            parts = {p.lower() for p in NAME_PART.findall(one)}
            if in_article and (name in BODY or parts - OTHER_PARTS - NEUTRAL or parts - NEUTRAL == {"header"}):
                continue
            if parts & OTHER_PARTS and not parts & LAYOUT:
                return True
    return False


def lines_of(page: str, gap: int, hints: bool = True) -> list[Line]:
    """The page's blocks of text; ``gap`` blank lines stand for every part that was left out and shows text."""
    lines: list[Line] = []
    texts: list[str] = []
    #: Open elements: name, whether left out, and the parents of text and of blocks in them.
    stack: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
    depth: Counter[str] = Counter()
    left_out = linked = at = 0

    def take(text: str) -> None:
        nonlocal linked
        if not left_out and text:
            texts.append(text)
            linked += len(text) if depth["a"] else 0

    def end_line() -> None:
        nonlocal linked
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                lines.append(Line(text, max(0, len(text) - linked), depth["article"] + depth["main"] > 0, stack[-1][2]))
            texts.clear()
        linked = 0

    while found := TAG.search(page, at):
        take(page[at : found.start()])
        at = found.end()
        name = (found["name"] or found["name2"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_line()
        elif name in ("br", "td", "th"):
            take(" ")
        if found["end"] or found["end2"]:
            while depth[name]:
                last, out, _, _ = stack.pop()
                depth[last] -= 1
                left_out -= out
                if last == name:
                    break
            continue
        if name in EMPTY:
            continue
        rest = found["rest"] or found["rest2"] or ""
        in_article = depth["article"] + depth["main"] > 0
        out = name in NEVER_CONTENT or name == "header" and not in_article
        out = out or hints and name not in ("html", "body", "main") and other_part(name, rest, in_article)
        if out and not hints and name == "form":
            out = False
        if out and not left_out:
            if name in INLINE:
                take(" ")
            elif name not in UNSEEN:
                lines += [Line()] * gap
        if name in RAW:
            closing = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        if not rest.endswith("/") or name not in ("svg", "path"):
            _, _, around, inside = stack[-1]
            if name not in INLINE:
                around, inside = inside, inside if name in RUNNING else at
            stack.append((name, out, around, inside))
            depth[name] += 1
            left_out += out
    take(page[at:])
    end_line()
    return lines


def trimmed(lines: list[Line]) -> list[Line]:
    """The lines with text, from the first to the last that has some outside links."""
    solid = [i for i, x in enumerate(lines) if x.length or x.article]
    return [x for x in lines[solid[0] : solid[-1] + 1] if x.text] if solid else []


def between_surge_and_dive(lines: list[Line], windows: Windows) -> list[Line]:
    """Lines of the stretches in which the window sums stay up."""
    size = windows.lines
    lengths = [max(x.length, windows.surge) if x.article else x.length for x in lines]
    padded = [0] * (size - 1) + lengths + [0] * (size - 1)
    sums = [sum(padded[i : i + size]) for i in range(len(lines) + size - 1)]
    surge = min(windows.surge, max(sums, default=0) / 2)
    stretches: list[list[int]] = []
    up = False
    for i, total in enumerate(sums):
        if up and total == 0 or not up and total >= surge > 0:
            up = not up
            if up:
                # The rise towards the surge belongs to it, as far as a window reaches.
                rise = next((j for j in range(i, max(0, i - size), -1) if sums[j - 1] == 0), max(0, i - size))
                stretches.append(list(range(rise, i)))
        if up:
            stretches[-1].append(i)
    # Window i covers the lines i - size + 1 to i.
    found = [trimmed(lines[max(0, s[0] - size + 1) : s[-1] + 1]) for s in stretches]
    if any(x.article for s in found for x in s):
        return [x for s in found for x in s if x.article]
    most = max(found, key=lambda s: sum(x.length for x in s), default=[])
    parents = {x.parent for x in most}
    return [x for s in found for x in s if sum(y.length for y in s) >= surge or x.parent in parents]


def extractor(windows: Windows) -> Callable[[bytes | None], str]:
    def extract(page: bytes | None) -> str:
        text = (page or b"").decode("utf-8", "replace")
        for hints in (True, False):
            kept = between_surge_and_dive(lines_of(text, windows.lines, hints), windows)
            if kept:
                return "\n".join(x.text for x in kept)
        return ""

    return extract


def main_text(page: Column, windows: Windows = Windows()) -> Column:
    """The main text of a page: its blocks in order, one per line.

    White space inside a block becomes one space and character references are
    decoded.  A page that would lose everything to the names of its parts is
    read again without regard to them.  A null or empty page, and one without
    any text, gives an empty text.  Pages are read whole and on their own.
    """
    return text_function(lambda: extractor(windows), pa.string())(page)
