"""Pages as trees of block elements, whose texts can be recognised on other pages."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from hashlib import blake2b

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr br".split()
)
"""Elements that do not break a line of text."""

SKIPPED = frozenset(
    "head nav footer aside form script style noscript template iframe object svg canvas audio video button select "
    "textarea dialog menu".split()
)
"""Elements that never hold the main text."""

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW_END = {n: re.compile(f"</{n}", re.I) for n in "script style textarea title noscript iframe template".split()}
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option p".split())
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|breadcrumbs?|footer|cookies?|consent|notice|comments?|replies|"
    r"respond|newsletter|subscribe|pop-?up|modal|complementary|contentinfo)(?:$|[\s_-])"
    r"|(?:masthead|alert|related|share|social|search|login)"
    r"(?=$|\s|[_-]+(?:area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|panel|posts?|section|"
    r"this|widget|wrap\w*|\d+)(?:$|[\s_-])))",
    re.I,
)
"""Names of elements beside the article. The words of the last group also begin names of content, as in share-price."""

_TOP = re.compile(r"(?:^|[\s_-])(?:header|banner)(?:$|[\s_-])", re.I)
"""Names of the top of a page; inside an article they name its own headline."""

_FRAMES = frozenset("html body main article".split())


@dataclass(slots=True)
class Node:
    """A block element, or a run of text if ``text`` is not empty."""

    key: str
    text: str = ""
    skipped: bool = False
    main: bool = False
    children: list[Node] = field(default_factory=list)


def parse(page: str | None) -> Node:
    """The tree of a page's block elements and texts.

    Character references are decoded and white space inside a text becomes one
    space. Missing end tags are supplied as browsers do for paragraphs, list
    items and table cells; unknown or crossed end tags are ignored.
    """
    page = page or ""
    root = Node("")
    stack, tags = [root], [""]
    words: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            top = stack[-1]
            top.children.append(Node("text", text, top.skipped, top.main))

    at = 0
    while tag := _TAG.search(page, at):
        if tag.start() > at:
            words.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        flush()
        if tag[1]:
            if name in tags:
                while tags.pop() != name:
                    stack.pop()
                stack.pop()
            continue
        if name in _VOID:
            continue
        if tags[-1] == "p" or (tags[-1] in _CLOSED_BY_SAME and tags[-1] == name):
            tags.pop()
            stack.pop()
        names, parent = tag[3] and _NAMES.findall(tag[3]), stack[-1]
        labels = " ".join(v for found in names for v in found[1:] if v) if names else ""
        skipped = parent.skipped or name in SKIPPED or (name == "header" and not parent.main)
        if tag[3] and not skipped:
            in_comment = re.search(r"\bcomments?\b", labels, re.I)
            aside = name not in _FRAMES and (_ASIDE.search(labels) or (not parent.main and _TOP.search(labels)))
            skipped = bool(in_comment or aside or _HIDDEN.search(tag[3]))
        node = Node(f"{name}.{labels}", "", skipped, parent.main or name in ("article", "main"))
        parent.children.append(node)
        if name in _RAW_END:
            end = _RAW_END[name].search(page, at)
            at = end.start() if end else len(page)
        stack.append(node)
        tags.append(name)
    words.append(page[at:])
    flush()
    return root


def marks(node: Node) -> list[tuple[Node, int]]:
    """The texts of a tree in page order, each with a number for its words and the elements around it.

    Equal texts inside equal elements have equal numbers, on any page.
    """
    found, waiting = [], [(node, b"")]
    while waiting:
        top, around = waiting.pop()
        own = blake2b(around + (top.text or top.key).encode("utf-8", "surrogatepass"), digest_size=8).digest()
        if top.text:
            found.append((top, int.from_bytes(own, "big", signed=True)))
        waiting.extend((child, own) for child in reversed(top.children))
    return found
