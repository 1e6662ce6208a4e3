"""Main text of web pages, by how text and punctuation spread over tag paths.

A page is cut into blocks (paragraphs, headings, list items, cells), each with the path of tags
from the root to it. For every path of the page, text length per block and punctuation per block
are summed up, smoothed over neighbouring blocks in page order and multiplied. Paths whose fused
value is high enough hold the content; an ``article`` or ``main`` element weighs more. The elements
that hold these paths are then taken whole, so that headings and short paragraphs stay.

Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and styles are
left out before, by their tags, roles and class names (English, German, French, Spanish). A name
only tells if it says nothing else: ``related-posts`` does, ``related-work`` doesn't. Such names and
form tags also stand on wrappers of the content, so they only count where they hold a small part of
the page's text.

The time grows in proportion to the page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never hold content.
LEFT_OUT = set("head title script style noscript template nav footer aside button select textarea iframe object svg canvas audio video dialog menu".split())
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run within a line of text; all others begin a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Elements whose end tag may be missing: a new one of the same set ends them.
ENDED_BY = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"h1", "h2", "h3", "h4", "h5", "h6"}) for tag in group}
# Words in class names, ids and roles of reader comments.
READERS = set("comment comments reply replies disqus kommentar kommentare commentaire commentaires comentario comentarios".split())
# The same for everything else that surrounds the content: adverts, menus, page edges, notices, forms, sharing, further reading.
SURROUNDINGS = READERS | set(
    """
    ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored
    anzeige anzeigen werbung annonce annonces publicite publicité anuncio anuncios publicidad
    breadcrumb breadcrumbs menu menü menú nav navbar navigation navegación pager pagination toolbar
    complementary contentinfo footer masthead pageheader sidebar siteheader fußzeile seitenleiste
    consent cookie cookies gdpr modal notice popup hinweis avis aviso
    login newsletter signup subscribe anmeldung
    share sharing social teilen partager compartir
    recommended related widget empfehlungen relacionados similaires
    """.split()
)
# Words that tell where or how an element stands, and nothing of what it holds.
PLACES = set(
    """
    area bar block body bottom box buttons card col column container fixed group inner item items left links list main outer overlay
    page panel post posts primary right row secondary section side site slot small sticky thread top unit wrap wrapper zone
    """.split()
)
NAME_PART = re.compile(r"[A-ZÀ-Þ]?[a-zß-ÿ]+|[A-ZÀ-Þ]+")
PUNCTUATION = re.compile(r"[.,;:!?¿¡…。，、؛،؟]")


def telling_words(names: str) -> frozenset[str]:
    """Words for surroundings in class names that hold no other word."""
    found = set()
    for name in names.split():
        parts = {part.lower() for part in NAME_PART.findall(name)}
        if parts <= SURROUNDINGS | PLACES:
            found |= parts & SURROUNDINGS
        found |= {"".join(NAME_PART.findall(name)).lower()} & SURROUNDINGS
    return frozenset(found)


class Block(NamedTuple):
    text: str
    link_chars: int
    path: int
    mark: int  # innermost element around it whose name tells of surroundings, 0 for none
    article: int  # outermost article or main element around it, 0 for none

    @property
    def own_chars(self) -> int:
        """Length of the text, less for links."""
        return max(0, len(self.text) - 2 * self.link_chars)


class Open(NamedTuple):
    """An element that hasn't ended yet."""

    tag: str
    path: int
    left_out: bool
    mark: int
    article: int


class _Page(HTMLParser):
    """The page's blocks in order, without those in elements that are left out.

    Paths and marked elements are trees: a list with each one's parent, which always comes before it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.path_names, self.path_parents, self.path_ids = [""], [0], {}
        self.mark_words, self.mark_parents, self.around_main = [frozenset()], [0], {0}
        self.articles = 0
        self.open = [Open("", 0, False, 0, 0)]
        self.open_tags: Counter[str] = Counter()
        self.link_depth = 0  # number of open elements where a link began
        self.parts: list[str] = []
        self.link_chars = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            around = self.open[-1]
            self.blocks.append(Block(text, self.link_chars, around.path, around.mark, around.article))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.link_depth = len(self.open)
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in VOID - {"hr"}:
            return
        self.end_block()
        if tag == "hr":
            return
        if tag == "body" or tag in ENDED_BY:
            self.end_unclosed(ENDED_BY.get(tag, {"head"}))
        around = self.open[-1]
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role"))
        left_out = around.left_out or tag in LEFT_OUT or (tag == "header" and not around.article)
        mark, article = around.mark, around.article
        if tag == "main" and not left_out:
            self.around_main.add(mark)
        words = frozenset() if tag in ("html", "body", "main") else telling_words(names) | ({tag} & {"form"})
        if words:
            self.mark_words.append(words)
            self.mark_parents.append(mark)
            mark = len(self.mark_words) - 1
        if tag in ("article", "main") and not article:
            self.articles += 1
            article = self.articles
        self.open.append(Open(tag, self.path_id(around.path, f"{tag}.{names}"), left_out, mark, article))
        self.open_tags[tag] += 1

    def path_id(self, parent: int, name: str) -> int:
        found = self.path_ids.setdefault((parent, name), len(self.path_names))
        if found == len(self.path_names):
            self.path_names.append(name)
            self.path_parents.append(parent)
        return found

    def end_element(self) -> None:
        self.open_tags[self.open.pop().tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0

    def end_unclosed(self, tags: set[str]) -> None:
        """End an open element of ``tags`` unless a container lies between."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                while len(self.open) > depth:
                    self.end_element()
                return
            if tag not in ENDED_BY:
                return

    def handle_endtag(self, tag):
        if tag == "a":
            self.link_depth = 0
        if tag in INLINE:
            return
        self.end_block()
        if self.open_tags[tag]:
            while self.open[-1].tag != tag:
                self.end_element()
            self.end_element()

    def handle_data(self, data):
        if not self.open[-1].left_out:
            self.parts.append(data)
            if self.link_depth:
                self.link_chars += len(data)


def _sum_up(values: list[int], parents: list[int]) -> list[int]:
    """Each element's value with those of all elements in it."""
    sums = list(values)
    for i in range(len(sums) - 1, 0, -1):
        sums[parents[i]] += sums[i]
    return sums


def without_surroundings(page: _Page) -> list[Block]:
    """The page's blocks without those in elements whose words tell that they surround the content.

    An element with a ``main`` element or half of the text is a wrapper, whatever its name; one of
    reader comments needs nearly all of it. A word that stands on half of the text in other elements
    tells nothing on this page. Only text in ``article`` and ``main`` elements counts, if there is any.
    """
    inside = [b for b in page.blocks if b.article]
    counted = inside if any(b.own_chars for b in inside) else page.blocks
    total = sum(b.own_chars for b in counted)
    held = [0] * len(page.mark_words)
    for block in counted:
        held[block.mark] += block.own_chars
    held = _sum_up(held, page.mark_parents)
    holds_main = _sum_up([int(i in page.around_main) for i in range(len(held))], page.mark_parents)

    def common(chars: int, words: frozenset[str]) -> bool:
        return chars > total * (0.9 if words & READERS else 0.5)

    telling = [frozenset()]
    for i, words in enumerate(page.mark_words[1:], 1):
        around = telling[page.mark_parents[i]]
        telling.append(around if holds_main[i] or common(held[i], words) else around | words)
    spoken = defaultdict(int)
    for block in counted:
        for word in telling[block.mark]:
            spoken[word] += block.own_chars
    return [b for b in page.blocks if all(common(spoken[word], frozenset([word])) for word in telling[b.mark])]


def _smooth(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def _lowest_around(paths: list[int], parents: list[int]) -> int:
    """The longest path that all ``paths`` begin with."""
    counts = [0] * len(parents)
    for path in paths:
        counts[path] += 1
    return max(i for i, count in enumerate(_sum_up(counts, parents)) if count == len(paths))


def content_blocks(page: _Page) -> list[Block]:
    """The blocks of the page's content, chosen by tag path.

    If the best path lies in an ``article`` or ``main`` element, the content is all of that element,
    of those like it, and of others whose paths have at least a tenth of its value. Without one, it is
    all of the lowest element that holds every path of enough value and the headings next to them.
    """
    blocks, parents = without_surroundings(page), page.path_parents
    if not blocks:
        return []
    paths = np.array([b.path for b in blocks])
    count = np.bincount(paths)[paths]
    length = np.bincount(paths, [b.own_chars for b in blocks])[paths] / count
    marks = np.bincount(paths, [len(PUNCTUATION.findall(b.text)) for b in blocks])[paths] / count
    weight = np.array([10.0 if b.article else 1.0 for b in blocks])
    fused = _smooth(length) * (1 + _smooth(marks)) * weight
    best = blocks[int(fused.argmax())]
    if best.article:
        plain = length * (1 + marks)
        enough = max(v for v, b in zip(plain, blocks) if b.article == best.article) / 10
        alike = {b.path for b in blocks if b.article == best.article}
        taken = {b.article for v, b in zip(plain, blocks) if b.article and (b.path in alike or v >= enough)}
        return [b for b in blocks if b.article in taken]
    is_heading = [re.match(r"h[1-6]\.", page.path_names[b.path]) is not None for b in blocks]
    enough = max(fused.std(), fused.max() / 4)
    chosen = [b.path == best.path or value >= enough for b, value in zip(blocks, fused)]
    for step, order in ((1, range(1, len(blocks))), (-1, range(len(blocks) - 2, -1, -1))):
        for i in order:  # headings in a row all belong to the text next to them
            chosen[i] = chosen[i] or (chosen[i - step] and is_heading[i])
    holder = _lowest_around([parents[b.path] for b, is_chosen in zip(blocks, chosen) if is_chosen], parents)
    within = [holder == 0]
    for i in range(1, len(parents)):
        within.append(i == holder or within[parents[i]])
    return [b for b in blocks if within[b.path]]


def main_text(html: str | None) -> str:
    return "\n".join(block.text for block in content_blocks(_Page(html or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the page's main ``text`` and its length ``n_chars`` in code points.

    Character references are decoded, white space in a block is one space, and blocks are joined by
    a line feed. A null or empty page, or one without content, has an empty text; a null ``url``
    stays null. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.record_batch({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(list(map(len, texts)), pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
