"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into flat blocks at block-level tags. Each block is described by its
number of words, the share of them inside links, the same two figures of the blocks
before and after it, and the part of the page that its enclosing elements name. A
decision tree trained on the labelled table below then tells article text from the
rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from parbook.llm.texts import keyed_texts, map_texts

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "part")

# Labelled blocks. links are shares of words in links; part is 1 inside an article or
# main element, -1 inside page furniture (menus, footers, adverts, ...), 0 elsewhere.
# The last column is 1 for article text.
LABELLED_BLOCKS = """
1 1 0 0 1 1 -1 0
2 1 1 1 2 1 -1 0
1 1 2 1 8 0 -1 0
8 0 1 1 9 0 -1 0
12 0 1 1 7 0 -1 0
30 0 2 1 60 0 -1 0
60 0.02 12 0 45 0 -1 0
14 0.1 80 0 0 0 -1 0
9 0.2 4 0 0 0 -1 0
25 0 120 0 30 0 -1 0
3 0 50 0 2 1 -1 0
90 0.05 40 0 20 0 -1 0
9 0 8 0 60 0 1 1
3 0 9 0 40 0 1 1
1 0 1 1 1 0 1 1
14 0 12 0 3 0 1 1
60 0 9 0 80 0.02 1 1
45 0.1 60 0 30 0 1 1
110 0.03 45 0 2 0 1 1
2 0 110 0 14 0 1 1
3 0 30 0 9 0.2 1 1
6 0.3 70 0 50 0 1 1
20 0.4 30 0 25 0.1 1 1
4 0.5 40 0 60 0 1 1
1 0 0 0 0 0 1 1
250 0.01 12 0 12 0 1 1
5 0 40 0 2 1 1 1
3 0 30 0 1 1 1 1
12 0 1 1 2 1 1 1
8 0 2 1 9 1 1 1
10 0.2 1 1 1 1 1 1
2 0 1 1 1 1 1 1
24 0.1 60 0 3 1 1 1
3 0 6 0 4 0.2 1 1
4 0.2 3 0 2 0 1 1
2 0 4 0.2 9 0 1 1
5 0 5 0 6 0 1 1
6 0.1 2 0 5 0 1 1
2 0 2 0 12 0 1 1
7 1 60 0 45 0 1 1
4 1 40 0 12 0 1 1
3 1 30 0 5 0 1 1
4 1 25 0 0 0 1 1
3 1 80 0 2 1 1 0
2 1 3 1 4 1 1 0
5 1 2 1 0 0 1 0
6 1 4 1 12 0.1 1 0
1 1 0 0 1 1 0 0
2 1 1 1 1 1 0 0
3 1 2 1 9 0 0 0
5 0.8 4 1 5 0.8 0 0
12 0.7 3 1 3 1 0 0
4 0 2 1 2 1 0 0
2 0 1 1 5 0.6 0 0
6 0 3 0 4 0.5 0 0
7 0.1 60 0 0 0 0 0
9 0.3 5 0.4 0 0 0 0
3 0 40 0 0 0 0 1
2 0 25 0 0 0 0 1
5 0 0 0 2 1 0 0
4 0 5 0 3 0 0 0
2 0 6 0 5 0 0 0
5 0.2 3 0 4 0 0 0
3 0 4 0 3 0 0 0
18 0.5 2 1 3 1 0 0
8 0 2 1 60 0 0 1
6 0 3 1 45 0.05 0 1
60 0 8 0 70 0 0 1
45 0.05 60 0 40 0 0 1
30 0.1 8 0 25 0 0 1
25 0 30 0 4 0 0 1
22 0.2 40 0.1 18 0 0 1
18 0 45 0 60 0 0 1
9 0 60 0 55 0 0 1
4 0 40 0 80 0 0 1
120 0.02 3 1 0 0 0 1
200 0 0 0 0 0 0 1
35 0.15 4 1 3 1 0 1
28 0 5 0 6 0.5 0 1
"""

_UNREAD = {"script", "style", "template", "noscript", "svg", "head", "title", "textarea", "select", "iframe", "object"}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form"}
_NAME_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices overlay "
    "pagination popup promo promoted related reply replies respond share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Sections that hold articles of their own, when they follow an article.
_OTHER_TEXTS = set("comment comments disqus reply replies respond related promo promoted sponsored".split())
# A class such as with-sidebar or no-comments says what is beside an element, not what it is.
_BESIDE = {"with", "without", "has", "no"}
_TAG_START = re.compile("<[a-zA-Z/]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Blocks(HTMLParser):
    """Collects flat blocks as (text, words, linked words, part of the page)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        # Open elements that hold blocks, with their part; -2 is furniture whatever is inside it.
        self.open: list[tuple[str, int]] = []
        self.articles = False  # whether an article element came before
        self.unread: str | None = None
        self.links = 0
        self.text: list[tuple[str, bool]] = []

    def end_block(self) -> None:
        text = " ".join("".join(piece for piece, _ in self.text).split())
        if text:
            linked = sum(len(piece.split()) for piece, in_link in self.text if in_link)
            words = text.count(" ") + 1
            self.blocks.append((text, words, min(linked, words), max(self.open[-1][1], -1) if self.open else 0))
        self.text = []

    def parse_comment(self, i, report=True):
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end  # one that never ends takes the rest of the page

    def parse_marked_section(self, i, report=True):
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)  # <![if ...]> and the like hold no text

    def handle_starttag(self, tag, attrs):
        if self.unread:
            # A body starts even when the head was never closed, and no block stands in a list of choices.
            if tag != "body" and (self.unread != "select" or tag in _INLINE or tag in ("option", "optgroup", "hr", "button")):
                return
            self.unread = None
        if tag in _INLINE:
            if tag == "a":
                self.links = 1  # links do not nest
            elif tag == "br":
                self.text.append((" ", False))
            return
        self.end_block()
        if tag in _UNREAD:
            self.unread = tag
        elif tag not in _EMPTY and tag not in ("p", "html", "body"):
            self.links = 0
            self.open.append((tag, self._part(tag, dict(attrs))))
            self.articles |= tag == "article"

    def handle_startendtag(self, tag, attrs):
        if tag in _EMPTY:
            self.handle_starttag(tag, attrs)
        elif tag not in _UNREAD or tag in ("script", "style", "textarea", "title"):
            self.handle_starttag(tag, attrs)  # a slash does not close these in HTML

    def handle_endtag(self, tag):
        if self.unread:
            if tag == self.unread:
                self.unread = None
            return
        if tag == "a":
            self.links = 0
        if tag in _INLINE:
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.unread:
            self.text.append((data, bool(self.links)))

    def _part(self, tag: str, attrs: dict[str, str | None]) -> int:
        outer = self.open[-1][1] if self.open else 0
        role = (attrs.get("role") or "").lower()
        if (
            outer < -1
            or tag in _FURNITURE_TAGS
            or role in _ROLES
            or "hidden" in attrs
            or outer < 1 and tag == "header"
        ):
            return -2
        names = set()
        for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if words and words[0] not in _BESIDE:
                names.update(words)
        holds_text = tag in ("article", "main") or role in ("main", "article")
        if names & _OTHER_TEXTS and (any(t == "article" for t, _ in self.open) if holds_text else self.articles):
            return -2
        if holds_text:
            return 1  # whatever words name it or the elements around it
        return -1 if names & _NAME_WORDS or outer == 0 and "header" in names else outer


def page_blocks(html: str) -> list[tuple[str, tuple[float, ...]]]:
    """Every text block of a page in page order, with its features."""
    parser = _Blocks()
    # A tag that the page breaks off says nothing; the parser would look for its end again and again.
    last = html.rfind(">") + 1
    broken = _TAG_START.search(html, last)
    parser.feed(html[: broken.start()] if broken else html)
    parser.close()
    parser.end_block()
    figures = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in parser.blocks), (0, 0.0)]
    return [
        (text, (*figures[i + 1], *figures[i], *figures[i + 2], part))
        for i, (text, _, _, part) in enumerate(parser.blocks)
    ]


def train_tree(rows: list[tuple[tuple[float, ...], int]], depth: int = 6):
    """A binary decision tree by Gini impurity: a label, or (feature, threshold, low branch, high branch)."""
    labels = Counter(label for _, label in rows)
    if len(labels) == 1 or depth == 0:
        return labels.most_common(1)[0][0]

    def impurity(part: list[int]) -> float:
        share = sum(part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            below = [label for x, label in rows if x[feature] <= cut]
            above = [label for x, label in rows if x[feature] > cut]
            splits.append((impurity(below) + impurity(above), feature, cut))
    if not splits:
        return labels.most_common(1)[0][0]
    _, feature, cut = min(splits)
    return (
        feature,
        cut,
        train_tree([r for r in rows if r[0][feature] <= cut], depth - 1),
        train_tree([r for r in rows if r[0][feature] > cut], depth - 1),
    )


def classify(tree, features: tuple[float, ...]) -> int:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if features[feature] <= cut else high
    return tree


def block_classifier():
    """The tree trained on the labelled table."""
    rows = [tuple(map(float, line.split())) for line in LABELLED_BLOCKS.strip().splitlines()]
    return train_tree([(row[:-1], int(row[-1])) for row in rows])


def main_text(html: str, tree) -> str:
    """The blocks classified as article text, in page order, one per line."""
    return "\n".join(text for text, features in page_blocks(html) if classify(tree, features))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page from its whole HTML.

    Returns ``page_id, url, text, n_chars``. A page that is null, empty or without
    article text has an empty text; a null url stays null; repeated rows stay.
    """
    from pyspark.sql import functions as F

    keyed = keyed_texts(pages.withColumn("_page", F.struct("page_id", "url")), "_page", "html")

    def make():
        tree = block_classifier()

        def extract(texts: list[bytes]) -> dict[str, object]:
            found = [main_text(html.decode(), tree) for html in texts]
            return {"text": found, "n_chars": [len(text) for text in found]}

        return extract

    found = map_texts(keyed, make, "text string, n_chars bigint")
    return found.select("doc_id.page_id", "doc_id.url", "text", "n_chars")
