"""Main text of web pages as the maximum-scoring run of tokens.

A page is a sequence of words and tags.  Words score positive, tags negative,
and words inside menus, adverts and the like negative too, by weights learned
from pages that mark their main content.  One scan finds the best contiguous run.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 400  # pages with marked content that the weights are learned from
TAG_SCORE = -0.1
MAIN = {"article", "main"}
# Elements whose text never belongs to an article.
UNSEEN = {
    "head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "canvas",
    "nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog",
}
# Names in class, id or role that mark such elements, alone or with the additions below.
MARKS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "hidden", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
# Inline and void elements do not end a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Their start tag ends an open element of the same kind, so they are often left unclosed.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
# "site-sidebar" and "comments-list" are marks; "has-sidebar", "comments-open" and "category-social" are not.
_MARK = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|post|article|primary|secondary|global|js)[-_]+)*(?:%s)"
    r"(?:[-_]+(?:area|bar|block|box|buttons|container|content|inner|links|list|section|wrap|wrapper|[0-9]+))*" % "|".join(sorted(MARKS))
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_WHOLE = {"html", "body", "main"}  # elements that are never left out by name


@dataclass(eq=False)
class Element:
    """An open element: what the weights know it by, and how likely its words are main content."""

    tag: str
    parent: Element | None
    keys: tuple[str, ...]  # those that no element around it has
    left_out: bool
    main: bool  # it is, or lies in, an article or main element
    score: float  # log-odds of its words by all keys that are open


Token = tuple[str, Element, bool]  # text or "", the element it is in, whether it ends a block


def _described(tag: str, attributes: str) -> tuple[list[str], bool]:
    """What the weights know an element by, and whether its text is left out wherever it is."""
    keys, left_out = [tag], tag in UNSEEN
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            keys += [f"{tag}.{part}" for part in value.split()]
            left_out |= tag not in _WHOLE and any(_MARK.fullmatch(part) for part in value.split())
        left_out |= name == "hidden" or (name == "aria-hidden" and value == "true")
        left_out |= name == "style" and "display:none" in "".join(value.split())
    return keys, left_out


def tokens(page: str, weights: dict[str, float]) -> Iterator[Token]:
    """Texts and tags of a page in order; the time grows with its length, however deep elements nest."""
    stack = [Element("", None, (), False, False, 0.0)]
    open_tags, open_keys = Counter(), set()

    def close(depth: int) -> None:
        for element in stack[depth:]:
            open_tags[element.tag] -= 1
            open_keys.difference_update(element.keys)
        del stack[depth:]

    for match in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = match.groups()
        if text:
            yield text, stack[-1], False
            continue
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            depth = len(stack) - 1 if open_tags[tag] else 0
            # An inline end tag closes nothing outside the block that it is in.
            while depth and stack[depth].tag != tag:
                depth = 0 if tag in INLINE and stack[depth].tag not in INLINE else depth - 1
            if depth:
                close(depth)
        else:
            if tag in UNCLOSED and stack[-1].tag == tag:
                close(len(stack) - 1)
            if tag not in VOID and not attributes.endswith("/"):
                keys, left_out = _described(tag, attributes)
                around = stack[-1]
                left_out |= tag == "header" and not around.main
                if tag not in INLINE or left_out:
                    new = tuple(k for k in dict.fromkeys(keys) if k not in open_keys)
                    score = around.score + sum(weights.get(k, 0.0) for k in new)
                    stack.append(Element(tag, around, new, around.left_out or left_out, around.main or tag in MAIN, score))
                    open_tags[tag] += 1
                    open_keys.update(new)
        yield (" " if tag == "br" else ""), stack[-1], tag not in INLINE


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Log-odds of a word being main content given an open element, from pages that mark their content.

    Elements that are always left out teach nothing about the elements around them.
    Nor does a page with most words outside: its marked elements are teasers or the like.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        elements: dict[Element, list[int]] = {}  # words inside and outside of main content, outer elements first
        for text, element, _ in tokens(page, {}):
            counts = elements.setdefault(element, [0, 0])
            if not element.left_out:
                counts[not element.main] += len(text.split())
        total = [sum(n[k] for n in elements.values()) for k in (0, 1)]
        if total[0] <= total[1]:
            continue
        for element, words in reversed(elements.items()):
            for counter, n in zip((inside, outside), words):
                if n:
                    counter.update(dict.fromkeys(element.keys, n))
            if element.parent in elements:
                around = elements[element.parent]
                around[0], around[1] = around[0] + words[0], around[1] + words[1]
    return {k: math.log((inside[k] + 1) / (outside[k] + 1)) for k in inside | outside if k not in ("html", "body")}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The best run of a page, as blocks joined by newlines; empty if no word scores above zero."""
    found = list(tokens(page, weights))
    best, best_run, total, start = 0.0, (0, 0), 0.0, 0
    for at, (text, element, _) in enumerate(found):
        words = len(text.split())
        if not words:
            total += TAG_SCORE
        elif element.left_out:
            total -= 0.01 * words  # is cut out of the run anyway
        else:
            total += words * max(-1.0, min(1.0, 1.0 + element.score))  # words in unknown elements count in full
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_run = total, (start, at + 1)
    blocks, open_block = [], []
    for text, element, ends in found[slice(*best_run)]:
        if ends:
            blocks.append("".join(open_block))
            open_block = []
        if text and not element.left_out:
            open_block.append(text)
    blocks.append("".join(open_block))
    return "\n".join(b for b in (" ".join(html.unescape(block).split()) for block in blocks) if b)


def extract_main_text(
    pages: DataFrame, html_col: str = "html", max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """``pages`` without ``html_col``, with ``text``: the article of each page.

    Weights come from at most ``max_labelled`` pages that hold an article or
    main element, chosen by a hash of their content.  Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined by a newline.  A null, empty or wordless page gives an empty text.
    An input column named ``text`` is replaced.
    """
    source = F.col(html_col)
    labelled = pages.where(source.rlike("(?i)<(article|main)[\\s>]")).select(source.alias("page"))
    labelled = labelled.withColumn("hashed", F.xxhash64("page"))
    # Only hashes are sorted; the pages themselves are fetched once they are chosen.
    chosen = [r["hashed"] for r in labelled.select("hashed").distinct().orderBy("hashed").limit(max_labelled).collect()]
    sample = labelled.where(F.col("hashed") <= max(chosen)).dropDuplicates(["hashed"]).collect() if chosen else []
    weights = learn_weights([r["page"] for r in sample])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column("page")]
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "text": pa.array(texts, pa.string())})

    kept = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"), source.alias("page"))
    schema = rows.select("row", F.lit("").alias("text")).schema
    out = rows.mapInArrow(extract, schema)
    return out.select(*[F.col("row").getField(c).alias(c) for c in kept], "text")
