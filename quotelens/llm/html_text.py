"""Main text of web pages by line-block distribution.

Markup is stripped into lines (one per block element). The text lengths of the
lines are summed over a sliding window of lines. The lines between two points
where the sum dives to nothing are a block, and every block in which the sum
surges is kept whole, with its short first and last lines. Menus, forms, adverts and the like count as lines without text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

WINDOW_LINES = 3
# A window with this much text is a surge; on pages of shorter lines, one with as much as their average line.
SURGE_CHARS = 120
# Lines that the page marks as its article or main part count this many times.
ARTICLE_WEIGHT = 3

# Elements whose content is never text of the page; their end is searched as text.
RAW = frozenset("script style noscript template title svg iframe textarea select".split())
NAME = re.compile(r"/?[a-zA-Z][a-zA-Z0-9]*")
MARK = re.compile("[>\"']")
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary "
                   "table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area br col embed hr img input link meta source wbr".split())
# What an element with an optional end tag gives way to, besides the end of what holds it.
GIVES_WAY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "tr": {"tr"}}

CHROME = frozenset("aside button dialog footer menu nav".split())
NAMED = re.compile(r"(?i)(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
# Words in names of elements that surround the text, and words that say nothing beside them.
CHROME_WORD = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|replies|disqus|cookies?|consent|notices?|alert|popup|"
                         r"modal|newsletter|subscribe|sidebar|menu|navigation|navbar|nav|breadcrumbs?|footer|share|social|related|"
                         r"widget|header")
NEUTRAL = frozenset("area bar block bottom box button buttons container form global icons inner item items left link links list "
                    "main page posts right section signup site slot stories thread top unit wrap wrapper".split())
# Lines beside an article that belong to the page and not to it.
PAGE_LINE = re.compile(r"(?i)(?:skip|jump) to (?:the )?(?:main )?(?:content|navigation)|(?:.{0,80}\W)?all rights reserved\W*|(?:©|copyright\b).{0,120}")
SURE, LIKELY = 2, 1


def chrome_by_name(attributes: str, in_article: bool) -> int:
    """Whether an element's class, id or role names it as surroundings of the text.

    A name of nothing but such words and neutral ones is sure ("site-footer"). One with other words may also
    mark what holds the text ("has-sidebar"), so it is only likely.
    """
    found = 0
    for value in NAMED.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = re.split("[-_]+", name)
            words = [part for part in parts if CHROME_WORD.fullmatch(part)]
            if words == ["header"] and (in_article or len(parts) == 1 or not NEUTRAL.issuperset(set(parts) - {"header"})):
                continue
            if words:
                found = max(found, SURE if all(part in words or part in NEUTRAL for part in parts) else LIKELY)
    return found


def tag_end(page: str, at: int) -> int:
    """Place of the > that ends the tag at ``at``; quotes may hold others. -1 without any."""
    while mark := MARK.search(page, at):
        if mark[0] == ">":
            return mark.start()
        quote = page.find(mark[0], mark.end())
        if quote < 0:
            return page.find(">", mark.end())
        at = quote + 1
    return -1


def tags(page: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, name, attributes) of every tag and comment in one pass; end tags keep their slash, comments have no name."""
    at = 0
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, "", ""
            continue
        name = NAME.match(page, start + 1)
        if not name and page[start + 1:start + 2] not in ("!", "?"):
            at = start + 1  # a plain less-than sign
            continue
        end = tag_end(page, start + 1)
        at = end + 1 if end >= 0 else len(page)
        word = name[0].lower() if name else ""
        attributes = page[name.end():at] if name else ""
        if word in RAW:
            close = re.compile(f"(?i)</{word}\\b").search(page, at)
            end = tag_end(page, close.start()) if close else -1
            at = end + 1 if end >= 0 else len(page)
            word = ""
        yield start, at, word, attributes


class Surroundings:
    """Elements that may hold no text of the page, numbered as they open; 0 is the page itself."""

    def __init__(self):
        self.parent, self.sure, self.closed, self.chars = [0], [0], [True], [0]

    def open(self, parent: int, sure: int) -> int:
        self.parent.append(parent)
        self.sure.append(sure)
        self.closed.append(False)
        self.chars.append(0)
        return len(self.parent) - 1

    def dropped(self) -> tuple[list[bool], list[bool]]:
        """Whether each element is dropped, and whether an article inside it is too.

        Likely surroundings stay if they hold most of the text that is not in sure ones: they wrap the page.
        A menu without an end tag ends where an article begins.
        """
        total = self.chars[:]
        for i in range(len(total) - 1, 0, -1):
            if self.sure[i] < SURE:
                total[self.parent[i]] += total[i]
        lines, articles = [False], [False]
        for i in range(1, len(total)):
            own = self.sure[i] == SURE or total[i] * 2 <= total[0]
            lines.append(lines[self.parent[i]] or own)
            articles.append(articles[self.parent[i]] or own and self.closed[i])
        return lines, articles


def page_lines(page: str) -> list[tuple[str, int]]:
    """(text, counted length) per block of a page in page order, without what surrounds the text."""
    found: list[tuple[str, bool, bool, int]] = []
    parts: list[str] = []
    held = Surroundings()
    stack: list[tuple[str, int]] = []  # open blocks and surroundings
    opened: Counter = Counter()
    linked, inside, in_link, at = 0, 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, opened["article"] + opened["main"] > 0, linked * 2 > len(text), inside))
            held.chars[inside] += len(text)
        parts.clear()
        linked = 0

    def pop(ended: bool) -> None:
        nonlocal inside
        name, group = stack.pop()
        opened[name] -= 1
        if group:
            held.closed[group] = ended
            inside = held.parent[group]

    for start, end, tag, attributes in tags(page):
        if start > at:
            parts.append(page[at:start])
            linked += (start - at) * in_link
        at = end
        name = tag.lstrip("/")
        if name == "a":
            in_link = name == tag
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            in_link = False
        if tag != name:
            if opened[name]:
                if name not in BLOCKS:
                    close()
                while stack[-1][0] != name:
                    pop(True)
                pop(True)
            continue
        while stack and name in GIVES_WAY.get(stack[-1][0], ()):
            pop(True)
        if not name or name in VOID:
            continue
        in_article = opened["article"] + opened["main"] > 0
        sure = SURE if name in CHROME or name == "header" and not in_article else LIKELY if name == "form" else 0
        if attributes and name not in ("html", "body", "article", "main"):
            sure = max(sure, chrome_by_name(attributes, in_article))
        if sure and name not in BLOCKS:
            close()
        if sure or name in BLOCKS:
            group = held.open(inside, sure) if sure else 0
            inside = group or inside
            stack.append((name, group))
            opened[name] += 1
    parts.append(page[at:])
    close()

    lines, articles = held.dropped()
    return [(text, len(text) * ARTICLE_WEIGHT if in_article else 0 if is_link else len(text))
            for text, in_article, is_link, group in found
            if not (articles if in_article else lines)[group] and (in_article or not PAGE_LINE.fullmatch(text))]


def main_text(page: str | None, window: int = WINDOW_LINES, surge: int = SURGE_CHARS) -> str:
    """Lines of the blocks with a surge, joined by line feeds; "" for empty pages."""
    lines = page_lines(page or "")
    lengths = [n for _, n in lines]
    sums = [sum(lengths[i:i + window]) for i in range(len(lines))]
    filled = [len(text) for text, n in lines if n]
    surge = min(surge, sum(filled) / max(1, len(filled)))
    kept: list[str] = []
    start = 0
    for end in range(len(lines) + 1):
        if end == len(lines) or not sums[end]:
            if max(sums[start:end], default=0) >= surge:
                kept += [text for text, n in lines[start:end] if n]
            start = end + 1
    return "\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the html column by ``text``; the row's other columns stay. NULL pages give ""."""
    others = [c for c in pages.columns if c not in (html_column, "text")]

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(page) for page in frame.pop("__page")]
            yield frame.assign(text=texts)

    source = pages.select(*others, pages[html_column].alias("__page"))
    schema = source.drop("__page").schema.add("text", "string")
    return source.mapInPandas(extract, schema)
