"""Reading web pages as trees of slots, and matching such trees.

Sibling elements of the same kind, such as the paragraphs of an article or the links
of a menu, are one slot.  So the tree of a page stays small however long its text is,
and pages of one design have nearly equal trees.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

#: Elements nested deeper than this count as siblings.
DEEPEST = 100

_TAG = re.compile(
    # Elements whose content is not text of the page, comments and declarations.
    r"<(?:(script|style|textarea|iframe|noscript|template|svg|select)\b.*?(?:</\1\b[^>]*>?|\Z)"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?"
    # Start and end tags; a quoted value may hold a '>'.
    r"|(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>?)",
    re.IGNORECASE | re.DOTALL,
)
_MARKS = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same group, unless one of the others lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

#: An element beside the article unless it lies in one, where it holds the heading.
OUTSIDE = 2

_ASIDE_TAGS = frozenset("head title nav footer aside form button dialog menu".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
#: Words in the class or id of elements around an article, not of its text.
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "respond share sharing sidebar skip social sponsor sponsored subscribe toolbar widget widgets".split()
)


@lru_cache(1 << 12)
def _kind(tag: str, attributes: str) -> tuple[str, int, bool]:
    """Label of an element, whether it lies beside the article (``OUTSIDE`` if only
    outside of one), and whether it is marked as an article itself."""
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _MARKS.finditer(attributes)}
    role = found.get("role", "")
    article = tag in ("article", "main") or role in ("article", "main") or found.get("itemprop") == "articlebody"
    names = found.get("class", "").split()
    words = {word for name in [*names, found.get("id", "")] for word in re.split(r"[^a-z]+", name)}
    beside = int(tag in _ASIDE_TAGS or role in _ASIDE_ROLES or (not words.isdisjoint(_ASIDE_WORDS) and tag not in ("html", "body")))
    if tag == "header" and not beside:
        beside = OUTSIDE
    plain = sorted(name for name in names if name.isalpha())
    return ".".join([tag, *plain]), beside, article


@dataclass
class Page:
    """The slots of a page, its title, and its text in page order.

    ``slots`` holds the parent and the label of each slot, parents first.  A piece of
    text is its slot, the text with character references decoded, and whether it is part
    of the article as far as its own page tells.
    """

    slots: list[tuple[int, str]] = field(default_factory=lambda: [(-1, "")])
    title: str = ""
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)

    @property
    def shape(self) -> str:
        return "\n".join(f"{parent} {label}" for parent, label in self.slots[1:])

    def slot_texts(self) -> list[str]:
        """The text of each slot, without the slots below it."""
        texts: list[list[str]] = [[] for _ in self.slots]
        for slot, text, _ in self.pieces:
            texts[slot].append(text)
        return [joined(text) for text in texts]


def joined(texts: Iterable[str]) -> str:
    """Texts put together, with every run of white space as one space."""
    return " ".join("".join(texts).split())


def text_hash(text: str) -> int:
    """A signed 64-bit hash of a text; 0 stands for the empty one."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) if text else 0


def read_page(html: str) -> Page:
    """Parse a page, however broken its markup is."""
    page = Page()
    number: dict[tuple[int, str], int] = {}
    # Elements: parent, whether beside the article, whether an article.
    elements: list[tuple[int, int, bool]] = [(-1, 0, False)]
    # Texts: element, slot, text, whether in a link.
    texts: list[tuple[int, int, str, bool]] = []
    # Open elements: tag, element, slot.
    open_: list[tuple[str, int, int]] = [("", 0, 0)]
    at = links = 0

    def close(index: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _, _ in open_[index:])
        block = any(tag not in _INLINE for tag, _, _ in open_[index:])
        if block:
            texts.append((open_[index][1], open_[index][2], " ", False))
        del open_[index:]

    def nearest(tags: set[str], stop: set[str] | frozenset[str] | None) -> int:
        """Place of the innermost open element of ``tags``, or 0.  The search ends at
        an element of ``stop``, or at any block if that is null."""
        for i in range(len(open_) - 1, 0, -1):
            tag = open_[i][0]
            if tag in tags:
                return i
            if tag in stop if stop is not None else tag not in _INLINE:
                return 0
        return 0

    for found in _TAG.finditer(html):
        if found.start() > at:
            text = html[at : found.start()]
            texts.append((open_[-1][1], open_[-1][2], unescape(text) if "&" in text else text, links > 0))
        at = found.end()
        if found[3] is None:
            continue
        tag, inline = found[3].lower(), found[3].lower() in _INLINE
        if found[2]:
            place = nearest({tag}, None if inline else frozenset())
            if place:
                close(place)
            elif not inline:
                texts.append((open_[-1][1], open_[-1][2], " ", False))
            continue
        if not inline and tag != "br":
            group, stop = _ENDS.get(tag, ({"p"}, None))
            place = nearest(group, stop)
            if place:
                close(place)
        if not inline:
            texts.append((open_[-1][1], open_[-1][2], " ", False))
        if tag in _EMPTY:
            continue
        attributes = found[4]
        label, beside, article = _kind(tag, attributes if "=" in attributes and _MARKS.search(attributes) else "")
        _, element, slot = open_[-1]
        if len(open_) <= DEEPEST:
            if not inline:
                slot = number.setdefault((slot, label), len(page.slots))
                if slot == len(page.slots):
                    page.slots.append((open_[-1][2], label))
            elements.append((element, beside, article))
            open_.append((tag, len(elements) - 1, slot))
            links += tag == "a"
    if at < len(html):
        text = html[at:]
        texts.append((open_[-1][1], open_[-1][2], unescape(text) if "&" in text else text, links > 0))

    inside, marked = _article_elements(elements)
    # Slots of nothing but links are menus, unless the page marks its article.
    spoken = {slot for _, slot, text, link in texts if marked or not (link or text.isspace())}
    page.pieces = [(slot, text, inside[element] and slot in spoken) for element, slot, text, _ in texts]
    titles = {i for i, (_, label) in enumerate(page.slots) if label.split(".")[0] == "title"}
    page.title = joined(text for slot, text, _ in page.pieces if slot in titles)
    return page


def _article_elements(elements: list[tuple[int, int, bool]]) -> tuple[list[bool], bool]:
    """Which elements belong to the article: those in an element marked as one, or all
    of a page without such a mark, except for what lies beside it.  Also whether there
    is a mark."""
    first = next((i for i, (_, beside, article) in enumerate(elements) if article and not beside), -1)
    # An element around the article is not beside it, whatever its name.
    around, at = set(), first
    while at >= 0:
        around.add(at)
        at = elements[at][0]
    out, within = [False] * len(elements), [False] * len(elements)
    for i, (parent, beside, article) in enumerate(elements[1:], 1):
        out[i] = out[parent] or (i not in around and (beside == 1 or (beside == OUTSIDE and not within[parent])))
        within[i] = within[parent] or (article and not out[i])
    return [not o and (w or first < 0) for o, w in zip(out, within)], first >= 0


def _tree(shape: str) -> tuple[list[str], list[list[int]]]:
    labels, children = [""], [[]]
    for line in shape.split("\n") if shape else []:
        parent, label = line.split(" ", 1)
        labels.append(label)
        children.append([])
        children[int(parent)].append(len(labels) - 1)
    return labels, children


@lru_cache(1 << 10)
def match_trees(shape: str, other: str) -> list[int]:
    """Simple tree matching: for each slot of ``shape`` its partner in ``other``, or -1.

    Partners have the same tag, partners of parents and the order of siblings.  The
    matching with the most pairs wins, pairs of equal class counting twice.
    """
    (labels, children), (other_labels, other_children) = _tree(shape), _tree(other)
    tags, other_tags = ([label.split(".", 1)[0] for label in names] for names in (labels, other_labels))
    pairs: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def weight(a: int, b: int) -> int:
        if tags[a] != other_tags[b]:
            return 0
        left, right = children[a], other_children[b]
        best = [[0] * (len(right) + 1)]
        each = [[weight(x, y) for y in right] for x in left]
        for row in each:
            line = [0]
            for j, w in enumerate(row):
                line.append(max(best[-1][j + 1], line[j], best[-1][j] + w if w else 0))
            best.append(line)
        chosen, i, j = [], len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((left[i], right[j]))
        pairs[a, b] = chosen
        return best[-1][-1] + 1 + (labels[a] == other_labels[b])

    weight(0, 0)
    partner = [-1] * len(labels)
    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        partner[a] = b
        todo += pairs[a, b]
    return partner
