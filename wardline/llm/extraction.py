"""Main text of web pages.

A page is cut into blocks of text, which are classified in two passes. The first
decides what length, link density and the density of common function words make
clear. Blocks that stay open, mostly short ones, then take the label of the
nearest decided neighbours. Function words are those of some known languages and
the words that many blocks of the page share. Markup adds hints where there is any: the
bounds of an article count as text, those of the page and all of navigation,
footers, comments and the like as not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of the languages that pages are written in.
STOP_WORDS = {
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or",
    "es": "de la que el en y a los del se las por un para con no una su al es lo como más o",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il",
}
_STOP_WORDS = [frozenset(words.split()) for words in STOP_WORDS.values()]

# Elements whose content is never text of the page.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "select",
          "button", "head")
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
BLOCKS = BOILERPLATE | ARTICLE | set(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark an element as something beside the article.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disclaimer footer login menu nav navbar navigation newsletter notice "
    "notices popup promo related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())

LONG, VERY_LONG = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.20, 0.30
MOST_LINKED = 0.5
# Share of a page's blocks in which a word must occur to count as one of its function words.
SHARED_BY = 0.3

_OPENING = re.compile(r"<!--|<[!?]|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)", re.IGNORECASE)
_ATTRIBUTES = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
_HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in HIDDEN}
_NAMING = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[a-z]+")
_WORDS = re.compile(r"\w+")


class Block(NamedTuple):
    text: str
    linked: int             # characters inside links
    tag: str
    side: bool              # inside navigation, an advert or the like
    article: int            # number of the article around it, 0 if none


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something beside the article; headers in an article are part of it."""
    if tag in BOILERPLATE:
        return not (tag == "header" and in_article)
    if tag in ("html", "body") or tag in ARTICLE or not attributes:
        return False
    words = {w for value in _NAMING.findall(attributes) for w in _NAME_WORDS.findall("".join(value).lower())}
    return bool(words & SIDE_WORDS) and not words & {"with", "has", "no"}


class Markup(NamedTuple):
    start: int
    end: int
    name: str = ""          # empty for comments, declarations and elements without text of the page
    close: bool = False
    attributes: str = ""


def page_markup(html: str) -> Iterator[Markup]:
    """All markup of a page in order; no part of the page is searched again and again.

    A quote that is never closed would make every later tag search the whole rest. After
    the first one, tags therefore end at the next ``>``.
    """
    position, last_end, quotes_close = 0, html.rfind(">"), True
    while opening := _OPENING.search(html, position):
        start, inside = opening.span()
        name = (opening["tag"] or "").lower()
        if opening[0] == "<!--":
            found = html.find("-->", inside)
            position = len(html) if found < 0 else found + 3
            yield Markup(start, position)
            continue
        if inside > last_end:
            return
        tag = _ATTRIBUTES.match(html, inside) if name and quotes_close else None
        quotes_close = quotes_close and (tag is not None or not name)
        position = tag.end() if tag else html.index(">", inside) + 1
        attributes = html[inside:position - 1]
        if name in _HIDDEN_END and not opening["close"]:
            if not attributes.endswith("/"):
                end = _HIDDEN_END[name].search(html, position)
                position = end.end() if end else len(html)
            name = attributes = ""
        yield Markup(start, position, name, bool(opening["close"]), attributes)


def page_blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text, decoded and with single spaces."""
    blocks: list[Block] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, bool, int]] = []
    opened: Counter[str] = Counter()
    linked = links = articles = position = 0
    tag, side, article = "", False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked, tag, side, article))
        pieces.clear()
        linked = 0

    for start, end, name, closes, attributes in page_markup(html):
        if start > position:
            text = html[position:start]
            pieces.append(text)
            linked += len(text) if links else 0
        position = end
        if name == "a":
            links = 0 if closes else 1
        elif name == "br":
            pieces.append(" ")
        if name not in BLOCKS and not attributes and not (closes and open_tags):
            continue
        if name in BLOCKS:
            close()
            links = 0
        if closes:
            if opened[name]:
                close()
                while True:
                    inner_name = open_tags.pop()[0]
                    opened[inner_name] -= 1
                    if inner_name == name:
                        break
        elif name and name not in VOID:
            beside = side or _is_side(name, attributes, article > 0)
            if name in ARTICLE and not article:
                articles += 1
            inner = articles if name in ARTICLE or article else 0
            if name in BLOCKS or beside != side:
                close()
                open_tags.append((name, beside, inner))
                opened[name] += 1
        tag, side, article = open_tags[-1] if open_tags else ("", False, 0)
    pieces.append(html[position:])
    close()
    return blocks


def _words(block: Block) -> list[str]:
    return _WORDS.findall(block.text.lower())


def page_function_words(blocks: list[Block]) -> set[str]:
    """Words that many blocks of a page share: its function words, whatever its language."""
    texts = [set(_words(b)) for b in blocks if not b.side and b.linked <= MOST_LINKED * len(b.text)]
    shared = Counter(word for words in texts for word in words)
    return {word for word, n in shared.items() if n >= max(3, SHARED_BY * len(texts))}


def first_label(block: Block, own_words: set[str], has_article: bool) -> bool | None:
    """Whether a block is text of the article; None if its own features leave it open.

    ``own_words`` are function words of the page beside those of the known languages.
    """
    if block.side:
        return False
    if block.linked > MOST_LINKED * len(block.text):
        return None if block.article and block.tag != "li" else False
    if len(block.text) < LONG:
        return None
    words = _words(block)
    density = max(sum(w in known for w in words) for known in (*_STOP_WORDS, own_words)) / max(len(words), 1)
    if density >= (FEW_STOP_WORDS if len(block.text) >= VERY_LONG else MANY_STOP_WORDS):
        return True
    # Very long text without links is no menu or notice, even in a language of unknown function words.
    return True if len(block.text) >= VERY_LONG and (block.article or not has_article) else None


def _decided_before(blocks: list[Block], labels: list[bool | None]) -> list[tuple[int, bool]]:
    """For each block, distance and label of the last decided one before it, or of the article's or page's bound."""
    found, at, label, article = [], -1, False, None
    for i, block in enumerate(blocks):
        if block.article != article:
            at, label, article = i - 1, block.article > 0, block.article
        found.append((i - at, label))
        if labels[i] is not None and not (article and block.side):
            at, label = i, labels[i]
    return found


def main_text(html: str | None) -> str:
    """Text of a page without what surrounds it; its blocks are joined by newlines.

    Null and empty pages, and pages without an article, give an empty text.
    """
    blocks = page_blocks(html or "")
    own_words = page_function_words(blocks)
    has_article = any(b.article for b in blocks)
    labels = [first_label(b, own_words, has_article) for b in blocks]
    before = _decided_before(blocks, labels)
    after = _decided_before(blocks[::-1], labels[::-1])[::-1]
    kept = []
    for block, label, (up, above), (down, below) in zip(blocks, labels, before, after):
        if label is None:
            if above == below or up == down:
                # A heading goes with what follows; between equals, text stays unless it lies beside an article.
                label = below if above == below or block.tag[:1] == "h" else block.article > 0 or not has_article
            else:
                label = above if up < down else below
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """Main text of each page, as a column."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extracted(html)
