"""A lenient HTML parser that builds a flattened tree with a hash for each subtree.

Parsing time is linear in page size, even for malformed or deeply nested markup.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Tags grouped by layout: void elements, headings and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav noscript ol p pre section summary table tbody td template tfoot th
    thead tr ul""".split()
)

# Document-level tags are often omitted or duplicated and carry no information about the page text.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Comments, declarations and elements whose content is not page text match without setting the `tag` group.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | (?P<raw>script|style|title|textarea|iframe|noframes)(?=[\s/>]) (?:[^<>]*/> | .*?(?:</(?P=raw)\s*>|\Z))
    | (?P<closing>/?)(?P<tag>[a-z][a-z0-9:_-]*+)(?=[\s/>]|\Z)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | [!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


@dataclass(eq=False)
class Element:
    """An element in the flattened HTML tree.

    `block` is its nearest block ancestor, `end` the index after its last descendant, and `size` its text length.

    `digest` hashes the subtree's tags and text along with its block ancestors, so identical text under a
    different block path hashes differently. Attributes and whitespace are ignored, so a menu keeps the
    same hash regardless of which entry is highlighted.
    """

    tag: str
    attributes: str
    place: int
    path: int
    block: "Element | None" = None
    end: int = 0
    size: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


def parse(html: str) -> list[Element | str]:
    """Parse HTML into elements and unescaped text nodes in document order, starting with an untagged root."""
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if start > offset:
            builder.add_text(unescape(html[offset:start]))
        offset = end
        closing, tag, attributes = match.group("closing", "tag", "attributes")
        if closing:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(unescape(html[offset:]))
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        root = Element("", "", 0, 0)
        self._nodes: list[Element | str] = [root]
        self._open, self._open_blocks = [root], [root]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list, {"": [root]})
        self._after_line_break = False

    def add_text(self, text: str) -> None:
        self._nodes.append(text)
        if non_whitespace := "".join(text.split()):
            self._open[-1].content.append(non_whitespace)
            self._open[-1].size += len(non_whitespace)
            self._after_line_break = False

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a block separator, like <hr>.
            if not self._after_line_break:
                self._nodes.append(" ")
                self._after_line_break = True
                return
            tag = "hr"
        while tag in BLOCK_TAGS and self._open_blocks[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(self._open_blocks[-1])

        block = self._open_blocks[-1]
        element = Element(
            tag,
            attributes,
            len(self._nodes),
            xxh64_intdigest(tag.encode(), block.path),
            block,
        )
        self._nodes.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            self._close(element)

    def end_tag(self, tag: str) -> None:
        """Close the matching element. Ignore unmatched end tags and inline end tags that would close a block."""
        if (matches := self._open_by_tag[tag]) and (
            tag in BLOCK_TAGS or matches[-1].place > self._open_blocks[-1].place
        ):
            self._close(matches[-1])

    def finish(self) -> list[Element | str]:
        self._close(self._nodes[0])
        return self._nodes

    def _close(self, element: Element) -> None:
        """Close `element` and any descendants that are still open."""
        while not element.end:
            current = self._open.pop()
            self._open_by_tag[current.tag].pop()
            if current is self._open_blocks[-1]:
                self._open_blocks.pop()
            current.end = len(self._nodes)
            current.digest = (
                xxh64_intdigest("".join(current.content).encode(), current.path) >> 1
            )
            if self._open and current.size:
                self._open[-1].content.append(f"<{current.digest}>")
                self._open[-1].size += current.size
