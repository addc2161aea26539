"""A small, forgiving HTML tree: enough structure to align pages and to read text block by block."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
BLOCKS = frozenset(("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot "
                    "th thead tr ul").split())
#: A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
SCOPES = frozenset("table ul ol dl select body".split())


class Node:
    """An element; ``children`` holds elements and texts in page order."""

    __slots__ = ("tag", "label", "children")

    def __init__(self, tag: str, label: str = ""):
        self.tag, self.label, self.children = tag, label, []

    @property
    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def parse(html: str) -> Node:
    """The tree of a page.  ``label`` joins class, id and role; hidden elements are labelled ``hidden``."""
    root = Node("html")
    stack, at, raw_end = [root], 0, None
    for token in TOKEN.finditer(html):
        if token.start() < at:
            continue
        if token.start() > at:
            stack[-1].children.append(html[at:token.start()])
        at = token.end()
        name = token[2]
        if not name:
            continue
        name = name.lower()
        if token[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == name:
                    del stack[depth:]
                    break
                if name not in BLOCKS and stack[depth].tag in BLOCKS:
                    break
            continue
        if name in BLOCKS:
            ends = CLOSES.get(name, frozenset())
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = stack[depth].tag
                if open_tag == "p" or open_tag in ends:
                    del stack[depth:]
                    break
                if open_tag in SCOPES or (open_tag in BLOCKS and not ends):
                    break
        if name in ("html", "body") and any(n.tag == name for n in stack):
            continue
        node = Node(name, label_of(token[3]) if token[3] else "")
        stack[-1].children.append(node)
        if name in RAW:
            raw_end = re.compile(rf"</{name}\s*>|\Z", re.I).search(html, at)
            at = raw_end.end()
        elif name not in VOID and len(stack) < 400:
            stack.append(node)
    if at < len(html):
        stack[-1].children.append(html[at:])
    return root


def label_of(attributes: str) -> str:
    found = []
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or (name == "style" and "display:none" in value.replace(" ", "")):
            found.append("hidden")
        elif name != "style":
            found.append(value)
    return " ".join(found)


def text_blocks(node: Node, skip) -> list[str]:
    """Texts of the blocks below ``node`` in page order, with character references decoded and white space joined.

    Elements for which ``skip`` holds are left out.
    """
    blocks: list[str] = []
    parts: list[str] = []

    def end_block():
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(text)
        parts.clear()

    def read(element: Node):
        for child in element.children:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag == "br":
                parts.append(" ")
            elif skip(child):
                if child.tag in BLOCKS:
                    end_block()
            elif child.tag in BLOCKS:
                end_block()
                read(child)
                end_block()
            else:
                read(child)

    read(node)
    end_block()
    return blocks
