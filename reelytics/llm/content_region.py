"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a sequence of words, which score positive, and tags, which score negative.
How negative a tag is comes from labelled pages: those that mark their article.  Tags
that occur inside articles cost next to nothing, tags of menus and frames cost a lot.
One linear scan finds the run with the highest sum, which is the article.  Elements that
never belong to it, like scripts, forms or reader comments, are left out before.  An
element that only its class, id or role calls so stays, at a cost, when it holds nearly
all of the page's text: it wraps the article, like a "content has-sidebar".

Where a page marks its article itself, the tags inside cost nothing and no run crosses its
edges.  So links, lists, tables and figures never cut a marked article short.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)"
                 r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
# Elements outside any article, and words in class, id or role that say so.
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "button", "select", "iframe", "svg", "dialog", "menu"}
BOILERPLATE = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent"
    r"|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav\w*|breadcrumbs?|share|sharing|social|related"
    r"|comments?|respond|disqus|complementary|contentinfo|search)(?![a-z])", re.I)
# Tags that don't end a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose end tag may be missing, and the tags that then end them: beginnings of others
# like them, and ends of what holds them.  A paragraph ends at any block's beginning or end.
BLOCKS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
ENDED_BY = {"p": (BLOCKS, set()), "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
            "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th", "tr"}, {"table"}), "th": ({"td", "th", "tr"}, {"table"}),
            "tr": ({"tr"}, {"table"})}
DEFAULT_COST = 3.0
WRAPPER_COST = 20.0
# How many times the words outside it an element must hold to be a wrapper.
WRAPPER_SHARE = 4


def tokens(page: str | None, wrappers: set[int], named: Counter) -> Iterator[tuple[str, str]]:
    """The page's tags as (name, "") and texts between them as ("", text), without left-out elements.

    A left-out element ends with its own closing tag, or where HTML lets that be missing;
    any other that is never closed ends where an article begins or the page ends.  Elements left out for their attributes
    have their words counted in ``named`` by position; those in ``wrappers`` stay, and
    so does every article outside of them.
    """
    page, at, place = page or "", 0, -1
    skipped, depth, articles, holders = "", 0, 0, 0
    for m in TAG.finditer(page):
        if not skipped and m.start() > at:
            yield "", page[at:m.start()]
        elif place >= 0:
            named[place] += len(page[at:m.start()].split())
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        closing = bool(m[2])
        if skipped:
            peers, holding = ENDED_BY.get(skipped, ((), ()))
            if name == skipped and not (peers and holders):
                depth += -1 if closing else 0 if peers else 1
            elif name in holding:
                holders += -1 if closing else 1
            implied = peers and (holders < 0 or holders == 0 and (
                name in peers if not closing else skipped == "p" and name not in INLINE | {"p"}))
            if depth == 0:
                skipped, place = "", -1
                continue
            if not implied and (name not in ("article", "main", "body") or closing or skipped == name
                                or name == "article" and BOILERPLATE.search(m[4])):  # a reader's comment, for example
                continue
            skipped, place = "", -1
        if name == "article":
            articles += -1 if closing else 1
        if not closing and name not in VOID:
            outside = name in LEFT_OUT or name == "header" and articles <= 0
            called = not outside and name not in ("html", "body", "main", "article") and BOILERPLATE.search(m[4])
            if called and m.start() in wrappers:
                yield "wrapper", ""
            elif outside or called:
                skipped, depth, holders, place = name, 1, 0, m.start() if called else -1
                yield "br", ""
                continue
        yield ("/" if closing else "") + name, ""
    if not skipped and at < len(page):
        yield "", page[at:]
    elif place >= 0:
        named[place] += len(page[at:].split())


def page_parts(page: str | None) -> list[tuple[str, str]]:
    """The page's ``tokens``, with the elements that wrap its article found."""
    wrappers: set[int] = set()
    while True:
        named: Counter = Counter()
        parts = list(tokens(page, wrappers, named))
        if not named or ("article", "") in parts or ("main", "") in parts:
            return parts
        words = sum(len(text.split()) for _, text in parts)
        found = {place for place, n in named.items() if n > WRAPPER_SHARE * words}
        if not found:
            return parts
        wrappers |= found


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """Text of the run with the highest score; of equal runs, the first and longest.

    A run in an article that the page marks comes first, unless one outside is several
    times as good: then the marked articles are teasers.
    """
    parts = page_parts(page)
    total, start, articles = 0.0, 0, 0
    best = {False: (0.0, (0, 0)), True: (0.0, (0, 0))}  # outside and inside of articles
    for i, (tag, text) in enumerate(parts):
        if tag in ("article", "/article"):
            before, articles = articles, max(0, articles + (1 if tag == "article" else -1))
            if not (before and articles):  # the edge of an outermost article
                total, start = 0.0, i + 1
                continue
        if not tag:
            total += len(text.split())
        elif not articles:
            total -= costs.get(tag, WRAPPER_COST if tag == "wrapper" else DEFAULT_COST)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best[articles > 0][0]:
            best[articles > 0] = total, (start, i + 1)
    span = max(best[True], (best[False][0] / WRAPPER_SHARE, best[False][1]))[1]
    pieces = [text if not tag else "" if tag.lstrip("/") in INLINE else " " for tag, text in parts[slice(*span)]]
    return " ".join(html.unescape("".join(pieces)).split())


def tag_costs(pages: DataFrame, html_col: str = "html", max_pages: int = 5000) -> dict[str, float]:
    """Cost of each tag, from about ``max_pages`` pages that mark their article.

    The cost is the tag's log-odds of standing outside an article rather than inside,
    at least 0.01 so that every tag costs something.  Without such pages all tags
    but those of plain text get ``DEFAULT_COST``.
    """
    known = pages.select(F.col(html_col).alias("html")).filter(F.col("html").contains("<article"))
    share = max_pages / max(1, pages.count())
    sample = known.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(1_000_000 * min(1, share)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                inside = False
                for m in TAG.finditer(page):
                    name = (m[2] or "") + (m[3] or "").lower()
                    inside = inside and name != "/article"
                    if name.strip("/"):
                        seen[name, inside] += 1
                    inside = inside or name == "article"
        yield pd.DataFrame([(t, i, n) for (t, i), n in seen.items()], columns=["tag", "inside", "n"])

    rows = sample.mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(
        F.sum("n").alias("n")).toPandas()
    uses = {(r.tag, r.inside): r.n for r in rows.itertuples()}
    costs = {name: 0.01 for tag in ("p", "br", "b", "i", "em", "strong", "h1", "h2") for name in (tag, "/" + tag)}
    for tag in {t for t, _ in uses}:
        costs[tag] = max(0.01, math.log((uses.get((tag, False), 0) + 1) / (uses.get((tag, True), 0) + 1)))
    return costs


def text_column(page: Column, costs: dict[str, float]) -> Column:
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, costs) for p in pages], dtype="object")

    return text(page)


def extracted_pages(pages: DataFrame, max_pages: int = 5000) -> DataFrame:
    """Per row of ``pages``: page_id, url, text (empty if there is none) and n_chars.

    Null and empty pages have no text; repeated rows each give a row; an empty table gives
    an empty table.
    """
    costs = tag_costs(pages, max_pages=max_pages)
    return (pages.select("page_id", "url", text_column(F.col("html"), costs).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
