"""Cut HTML into leaf blocks: stretches of text between block-level tags, with the elements around them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements whose content is never text of the page.
UNSEEN = frozenset(("script", "style", "template", "noscript", "svg", "iframe", "object", "textarea", "title"))
# Elements that do not interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same group.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Always ends: a comment, tag or quoted value that is never closed reaches to the end of the page.
# A quotation mark opens a value only after an equals sign; comments end as in browsers.
MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z))",
    re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    path: tuple[str, ...]
    """Open elements from the outside in, each as its tag with the words of its class, id and role."""
    linked: int
    """Characters of the text that stand inside links."""


def element(tag: str, attributes: str) -> str:
    if not attributes or "=" not in attributes:
        return tag
    names = " ".join("".join(m) for m in NAMED.findall(attributes)).lower()
    return " ".join([tag, *NAME_PART.findall(names)])


def leaf_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order. References are decoded and white space is one space each."""
    blocks: list[Block] = []
    tags: list[str] = []
    path: list[str] = []
    parts: list[str] = []
    linked, links = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(path), min(linked, len(text))))
        parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        mark = MARKUP.search(html, at)
        text = html[at : mark.start() if mark else len(html)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not mark:
            break
        at = mark.end()
        if mark[2] is None:
            continue
        tag, closing = mark[2].lower(), bool(mark[1])
        if tag == "svg" and mark[3].endswith("/"):  # the other unseen elements cannot close themselves
            continue
        if tag in UNSEEN and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in INLINE:
            links += (tag == "a") * (-1 if closing and links else 0 if closing else 1)
            if tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if closing:
            if tag in tags:
                depth = len(tags) - 1 - tags[::-1].index(tag)
                del tags[depth:], path[depth:]
        elif tag not in VOID:
            if tags and tags[-1] in SELF_CLOSING.get(tag, ()):
                del tags[-1], path[-1]
            tags.append(tag)
            path.append(element(tag, mark[3]))
    close()
    return blocks
