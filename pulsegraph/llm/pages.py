"""Main text of web pages, by two passes of rules over text blocks.

The first pass decides the clear blocks from what they hold: how many common words,
how long, how much of it links. The second lets short or odd blocks follow their
nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegraph.llm.quality import STOP_WORDS

#: A tag after its name: quotes only hold a ``>`` where a value starts, and where they leave the tag an end.
REST = r"""(?:(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+(?=>)|[^>]*)"""
#: Of a head's elements only the title has text of its own to skip, so a head needs no end tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>script|style|noscript|template|svg|math|iframe|object|title|select|textarea|button)(?![\w:-]){REST}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>{REST})>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Tags that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Sections that never belong to an article's text, by tag and by names in their class, id or role.
ASIDE = set("nav footer aside menu dialog header".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr header menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget alert complementary contentinfo search".split()
)
#: Of these, the ones whose articles are not the page's either: comments, menus, adverts, notes in the margin.
CLOSED = set(
    "aside dialog ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments disqus menu nav navbar navigation "
    "pager pagination promo promoted related replies sponsor sponsored".split()
)
#: Words that may follow such a name without changing what it names: a menu-list is a menu, a search-result no search.
HOLDERS = set(
    "area articles bar block body box button buttons col column container content form icon icons info inner item items left links list "
    "main media message outer posts primary right secondary section signup slot stories text top bottom unit widget widgets wrap wrapper".split()
)
#: Words that tell of a section elsewhere: has-sidebar.
STATES = set("has have hide is no not show with without".split())
MAIN = {"article", "main"}
#: Tags around all of a page; nothing they say of themselves drops its text.
WHOLE = {"html", "head", "body"}
COMMON = frozenset(STOP_WORDS)

LONG, LINKED, COMMON_SHARE = 70, 0.33, 0.08
#: A form with this share of the page's text is a frame around the page.
FRAME = 0.8


@dataclass
class Block:
    """A run of text between block tags: its text, linked characters, article and form (0: none) and label, once decided."""

    text: str
    linked: int
    article: int
    form: int
    aside: bool
    good: bool | None = None


@lru_cache(4096)
def _section(name: str) -> str:
    """The section that a class, id or role names, if any: ``comment`` for ``post-comment-list``."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return words[-1] if words and words[-1] in ASIDE_NAMES and not STATES.intersection(words) else ""


def _aside(tag: str, rest: str, in_article: bool) -> int:
    """0: may hold the page's text; 1: only in articles of its own; 2: not at all."""
    if tag in WHOLE:
        return 0
    found = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(rest)}
    if "hidden" in found or found.get("aria-hidden") == "true":
        return 2
    names = {tag} & ASIDE
    if tag not in MAIN:
        names |= {_section(name) for key in ("class", "id", "role") for name in found.get(key, "").split()} - {""}
    if in_article and names == {"header"}:
        return 0
    return 2 if names & CLOSED else 1 if names else 0


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order, character references decoded, white space joined."""
    found: list[Block] = []
    text: list[str] = []
    stack: list[tuple[str, int, int, int]] = []
    article, form, aside, articles, forms, links, linked, at = 0, 0, 0, 0, 0, 0, 0, 0
    frames: set[int] = set()
    opened = Counter[str]()

    def end() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            found.append(Block(whole, linked, article, form, aside > 0))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        linked += len(part) if links else 0

    # A page that is cut off inside a tag ends before it; the added sign closes that tag.
    for token in TOKEN.finditer(page + ">"):
        add(page[at : token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag == "a":
            links = 0 if token["close"] else 1
        elif tag == "br":
            text.append(" ")
        elif token["hidden"] or not tag:
            continue
        elif token["close"]:
            if tag not in INLINE:
                end()
            while opened[tag]:
                name, article, form, aside = stack.pop()
                opened[name] -= 1
                if name == tag:
                    break
        else:
            own = _aside(tag, token["rest"], bool(article))
            if tag not in INLINE:
                end()
                links = 0
            if tag not in VOID and (own or tag not in INLINE and tag not in ("p", "li", "tr", "td", "th", "dt", "dd", "option")):
                stack.append((tag, article, form, aside))
                opened[tag] += 1
                aside = max(aside, own)
                if tag == "form" and not form:
                    forms += 1
                    form = forms
                elif tag in MAIN:
                    frames.add(form)
                    if aside == 1:
                        article = aside = 0
                    if not article:
                        articles += 1
                        article = articles
    add(page[at:])
    end()
    sizes = Counter[int]()
    for b in found:
        sizes[b.form] += 0 if b.aside else len(b.text)
    frames |= {f for f, size in sizes.items() if size >= FRAME * sizes.total()}
    for b in found:
        b.aside = b.aside or b.form > 0 and b.form not in frames
    return found


def decide(found: list[Block]) -> None:
    """Label every block good or not, in two passes.

    Where no long block has enough common words, the page's language has no list of them, and length decides.
    """
    long = []
    for b in found:
        if b.aside or b.linked > LINKED * len(b.text):
            # A sentence of an article may be mostly a link; it follows its neighbours unless it is nothing else.
            b.good = None if b.article and not b.aside and b.linked < len(b.text) else False
        elif len(b.text) >= LONG:
            long.append(b)
            words = [w.strip(".,;:!?\"'()").lower() for w in b.text.split()]
            if sum(w in COMMON for w in words) >= COMMON_SHARE * len(words):
                b.good = True
    if not any(b.good for b in long):
        for b in long:
            b.good = True
    before: list[Block | None] = []
    last: dict[int, Block] = {}
    for b in found:  # the nearest decided block above, in the same article or outside of all
        before.append(last.get(b.article))
        if b.good is not None and not b.aside:
            last[b.article] = b
    last, labels = {}, []
    for b, above in zip(reversed(found), reversed(before)):
        below = last.get(b.article)
        if b.good is None:
            near = [x.good for x in (above, below) if x]
            labels.append((b, any(near) or not near if b.article else bool(near) and all(near)))
        elif not b.aside:
            last[b.article] = b
    for b, good in labels:
        b.good = good


def main_text(page: str | None) -> str:
    """A page's main text: its good blocks joined by spaces."""
    found = blocks(page or "")
    decide(found)
    return " ".join(b.text for b in found if b.good)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; ``text`` is the article without what surrounds it.

    A null or empty page has an empty text. Repeated rows are read one by one; an
    empty table gives no rows; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(2)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
