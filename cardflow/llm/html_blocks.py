"""Cutting an HTML page into its leaf blocks of text, each with what surrounds it."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol optgroup option p
    pre search section select summary table tbody td textarea tfoot th thead title tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN_TAGS = frozenset("script style template svg math iframe object canvas audio video title noframes".split())
#: An element of the first kind is closed by the start of one of the second, up to a parent of the third.
CLOSED_BY = {
    "p": (BLOCK_TAGS - {"button", "option", "optgroup"}, {"button", "td", "th", "caption", "object"}),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}), "th": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
    "tr": ({"tr", "tbody", "tfoot"}, {"table"}), "option": ({"option", "optgroup"}, {"select"}),
}
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)
    (?P<attributes>(?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S | re.X)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries, its element, its ancestors' tags and names, and the share inside links."""

    text: str
    tag: str
    around: frozenset[str]
    linked: float


def name_words(attributes: str) -> set[str]:
    """Words in an element's class, id and role, in lower case and without a plural s."""
    words = {w.lower() for value in NAMING.findall(attributes) for w in NAME_PART.findall(" ".join(value))}
    return {w.removesuffix("s") if len(w) > 3 else w for w in words}


def leaf_blocks(page: str | None) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space collapsed.

    Unclosed and stray tags are treated as browsers treat them. A null page has no block.
    """
    page = page or ""
    blocks: list[Block] = []
    open_: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    counts: dict[str, int] = {}
    pieces: list[str] = []
    where, linked, length = open_[0], 0, 0

    def add(text: str) -> None:
        nonlocal where, linked, length
        text = html.unescape(text) if "&" in text else text
        solid = len(text) - text.count(" ")
        if not length and solid:
            where = next(e for e in reversed(open_) if e[0] in BLOCK_TAGS or not e[0])
        pieces.append(text)
        length += solid
        linked += solid if counts.get("a") else 0

    def finish() -> None:
        nonlocal linked, length
        if text := " ".join("".join(pieces).split()):
            blocks.append(Block(text, where[0], where[1], linked / max(length, 1)))
        pieces.clear()
        linked = length = 0

    def close(tag: str, limits: set[str] | frozenset[str] = frozenset()) -> None:
        """Close the innermost ``tag`` and all inside it, unless an element of ``limits`` is nearer."""
        if counts.get(tag):
            at = len(open_) - 1
            while open_[at][0] != tag:
                if open_[at][0] in limits:
                    return
                at -= 1
            for name, _ in open_[at:]:
                counts[name] -= 1
            del open_[at:]

    at = 0
    while found := MARKUP.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            finish()
        elif tag in VOID_TAGS:
            pieces.append(" ")
        if not tag:
            continue
        if found["end"]:
            close(tag, {"table"} if tag != "table" else frozenset())
        elif tag in UNSEEN_TAGS:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID_TAGS:
            for name, (starts, limits) in CLOSED_BY.items():
                if tag in starts:
                    close(name, limits)
            words = name_words(found["attributes"]) if "=" in found["attributes"] else ()
            open_.append((tag, open_[-1][1] | {f"in {tag}"} | {f"named {w}" for w in words}))
            counts[tag] = counts.get(tag, 0) + 1
    add(page[at:])
    finish()
    return blocks
