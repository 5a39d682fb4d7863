"""Extract the main text of a parsed page, given the subtrees that belong to its site template.

Frequency counts detect content repeated across a site. They miss ads and comments, which vary by page,
and detect nothing on hosts with only one or two pages. Markup heuristics cover those cases.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

from parqline.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element

Nodes = list[Element | str]

# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav noscript object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disqus
    foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar trending widget""".split()
)
# Names such as `has-sidebar` or `category-social` describe an element's features or topic, not its role.
_QUALIFYING_NAME = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no|category|tag|topic)[-_][\w-]+|[\w-]+[-_](?:enabled|disabled|free)(?![\w-]))",
    re.IGNORECASE,
)
# Headings of comment threads, ads and related-article lists in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]*(?:(?:reader\ )?comments | leave\ a\ (?:comment|reply) | kommentare | commentaires | comentarios
    | advertisement | anzeige | publicité | publicidad | related\ (?:articles|posts|stories))[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
_MAX_HEADING_NODES = 12
_ARIA_LABEL = re.compile(r"""\saria-label\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE)
_NAME_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_FLAG = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)

# Block elements that group other blocks, as opposed to paragraphs, headings, list items and table cells.
_CONTAINER_TAGS = frozenset(
    "address aside center dialog div dl footer form header menu nav ol section table ul".split()
)

# Outside an `article`, blocks above this link density are treated as navigation.
_MAX_LINK_DENSITY = 0.8


class _Block(NamedTuple):
    """A text block with its enclosing element and link density (the fraction of its text inside links)."""

    text: str
    element: Element
    link_share: float


class Subtree(NamedTuple):
    """A block element that contains text. `in_article` is true inside an `article` or `main`.

    `is_frame` marks a container outside the body text, such as a menu. `is_headline` marks an `h1` within
    the body text. `is_furniture` marks boilerplate detected from markup alone, including its descendants.
    """

    digest: int
    in_article: bool
    is_frame: bool
    is_headline: bool
    is_furniture: bool


def subtrees(nodes: Nodes) -> list[Subtree]:
    """Return the block elements that contain text, deduplicated by digest."""
    elements = [node for node in nodes if isinstance(node, Element)]
    blocks = [
        element for element in elements if element.size and element.tag in BLOCK_TAGS
    ]
    body_positions = _find_body_blocks(blocks)
    should_drop = _build_drop_predicate(nodes, elements)
    flags_by_digest = {}
    retained_digests = set()
    article_end = 0
    body_end = 0
    dropped_end = 0
    for block in blocks:
        if block.place >= dropped_end:
            if should_drop(block):
                dropped_end = block.end
            else:
                retained_digests.add(block.digest)
        if block.tag == "article" or _is_main(block):
            article_end = max(article_end, block.end)
        contains_body = _contains_any_position(block, body_positions)
        if (
            block.tag == "article"
            or contains_body
            and body_positions[bisect_left(body_positions, block.place)] == block.place
        ):
            body_end = max(body_end, block.end)
        in_body = block.place < body_end
        is_frame = block.tag in _CONTAINER_TAGS and not in_body and not contains_body
        flags_by_digest[block.digest] = (
            block.place < article_end,
            is_frame,
            in_body and block.tag == "h1",
        )
    return [
        Subtree(digest, *flags, digest not in retained_digests)
        for digest, flags in flags_by_digest.items()
    ]


def main_text(nodes: Nodes, template: Container[int] = ()) -> str:
    """Return the article's text blocks joined by blank lines, excluding boilerplate and subtrees in `template`."""
    root = nodes[0]
    elements = [node for node in nodes if isinstance(node, Element)]
    title_positions = [element.place for element in elements if element.tag == "h1"]
    should_drop = _build_drop_predicate(nodes, elements, template)

    articles = list(
        _find_outermost_elements(
            nodes, lambda element: element.tag == "article", should_drop
        )
    )
    titled_articles = [
        article
        for article in articles
        if _contains_any_position(article, title_positions)
    ]
    if not titled_articles:
        # If the title is outside every `article` element, those elements may be teasers or comments.
        main = next(_find_outermost_elements(nodes, _is_main, should_drop), None)
        body_blocks = list(
            _iter_text_blocks(
                nodes,
                main or root,
                lambda element: should_drop(element)
                or not main
                and _is_site_header(element),
            )
        )
        if not articles or any(block.element.tag == "h1" for block in body_blocks):
            return "\n\n".join(
                block.text for block in _find_article_by_title(elements, body_blocks)
            )
    return "\n\n".join(
        block.text
        for article in titled_articles or articles
        for block in _iter_text_blocks(nodes, article, should_drop)
    )


def _build_drop_predicate(
    nodes: Nodes, elements: list[Element], template: Container[int] = ()
) -> Callable[[Element], bool]:
    """Build a predicate for whether to drop an element's subtree because it is boilerplate or in `template`."""
    root = nodes[0]
    title_positions = [element.place for element in elements if element.tag == "h1"]
    main_positions = [element.place for element in elements if _is_main(element)]
    boilerplate_sections = set(_find_boilerplate_by_heading(nodes))

    def should_drop(element: Element) -> bool:
        if (
            element.digest in template
            or element.tag in _BOILERPLATE_TAGS
            or _is_hidden(element)
        ):
            return True
        # Some sites wrap the whole page in a form, or name a content wrapper after an adjacent sidebar.
        is_large = element.tag == "article" or element.size > root.size / 3
        if element not in boilerplate_sections and not _has_boilerplate_name(
            element, may_be_wrapper=is_large
        ):
            return False
        return not (
            _contains_any_position(element, main_positions)
            or is_large
            and _contains_any_position(element, title_positions)
        )

    return should_drop


def _find_body_blocks(blocks: list[Element]) -> list[int]:
    """Return the positions of the block with the most text (its own plus leaf children's) and its matching siblings."""
    parents = {block.block for block in blocks}
    text_lengths = Counter(
        {
            block: block.size
            for block in blocks
            if block in parents or not block.block.tag
        }
    )
    for block in blocks:
        if block in parents and block.block.tag:
            text_lengths[block.block] -= block.size
    if not text_lengths:
        return []
    ((body, _),) = text_lengths.most_common(1)
    if body.tag == "div" and not body.attributes:
        return [body.place]
    signature = (body.block, body.tag, body.attributes)
    return [
        block.place
        for block in blocks
        if (block.block, block.tag, block.attributes) == signature
    ]


def _find_article_by_title(
    elements: list[Element], blocks: list[_Block]
) -> list[_Block]:
    """Infer an untagged article from the lowest common ancestor of the title and the largest paragraph group.

    Siblings with the same tag and attributes are included. If there is no title, return all prose blocks.
    """
    prose = [
        block
        for block in blocks
        if block.link_share <= _MAX_LINK_DENSITY or block.element.tag in HEADING_TAGS
    ]
    titles = [block.element for block in prose if block.element.tag == "h1"]
    text_lengths: Counter[Element] = Counter()
    for text, element, _ in prose:
        if element.tag not in HEADING_TAGS:
            text_lengths[element.block if element.tag == "p" else element] += len(text)
    if not titles or not text_lengths:
        return prose

    ((article, _),) = text_lengths.most_common(1)
    while not _contains_any_position(article, [titles[0].place]):
        article = article.block
    signature = (article.block, article.tag, article.attributes)
    sections = [
        node
        for node in elements
        if (node.block, node.tag, node.attributes) == signature
    ]
    article_positions = {
        pos for section in sections for pos in range(section.place, section.end)
    }
    return [block for block in prose if block.element.place in article_positions]


def _find_boilerplate_by_heading(nodes: Nodes) -> Iterator[Element]:
    """Yield elements that start with a boilerplate heading such as "3 Comments"."""
    last_text_pos = 0
    for pos, node in enumerate(nodes):
        if isinstance(node, str):
            last_text_pos = pos if node.strip() else last_text_pos
        elif (
            node.tag in HEADING_TAGS
            and last_text_pos < node.block.place
            and node.end - pos <= _MAX_HEADING_NODES
        ):
            heading = "".join(
                part for part in nodes[pos : node.end] if isinstance(part, str)
            )
            if node.tag != "h1" and _BOILERPLATE_HEADING.fullmatch(
                " ".join(heading.split())
            ):
                yield node.block


def _contains_any_position(element: Element, positions: list[int]) -> bool:
    return bisect_left(positions, element.place) < bisect_left(positions, element.end)


def _find_outermost_elements(
    nodes: Nodes, predicate: Callable, should_drop: Callable
) -> Iterator[Element]:
    pos = 1
    while pos < len(nodes):
        node, pos = nodes[pos], pos + 1
        if isinstance(node, Element):
            if not node.size or should_drop(node):
                pos = node.end
            elif predicate(node):
                yield node
                pos = node.end


def _iter_text_blocks(
    nodes: Nodes, root: Element, should_drop: Callable
) -> Iterator[_Block]:
    """Yield the non-empty text blocks under `root` in document order."""
    open_blocks = [root]
    link_end = 0
    pos = root.place + 1
    segments: list[tuple[Element, list[str], list[str]]] = [(root, [], [])]
    while pos < root.end:
        while open_blocks[-1].end <= pos:
            open_blocks.pop()
            segments.append((open_blocks[-1], [], []))
        node, pos = nodes[pos], pos + 1
        if isinstance(node, str):
            _, texts, link_texts = segments[-1]
            texts.append(node)
            if pos <= link_end:
                link_texts.append(node)
            continue
        if node.tag in BLOCK_TAGS:
            open_blocks.append(node)
            segments.append((node, [], []))
        elif node.tag == "a":
            link_end = node.end
        if should_drop(node):
            pos = node.end

    for element, texts, link_texts in segments:
        if text := " ".join("".join(texts).split()):
            yield _Block(
                text,
                element,
                (
                    _count_alphanumeric("".join(link_texts))
                    / max(1, _count_alphanumeric(text))
                    if link_texts
                    else 0.0
                ),
            )


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _is_main(element: Element) -> bool:
    return element.tag == "main" or bool(
        element.attributes and _MAIN_ROLE.search(element.attributes)
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(
        attributes
        and (
            _HIDDEN_STYLE.search(attributes)
            or _HIDDEN_FLAG.search(_QUOTED.sub("", attributes))
        )
    )


def _get_attribute_words(
    element: Element, without_qualifiers: bool = False
) -> set[str]:
    names = " ".join(_NAME_ATTRIBUTE.findall(element.attributes))
    return set(
        map(
            str.lower,
            _WORD.findall(
                _QUALIFYING_NAME.sub("", names) if without_qualifiers else names
            ),
        )
    )


def _has_boilerplate_name(element: Element, may_be_wrapper: bool) -> bool:
    if element.tag == "form":
        return True
    # Classes in code blocks are for syntax highlighting, so `comment` does not indicate boilerplate there.
    if not element.attributes or element.block.tag == "pre":
        return False
    has_boilerplate_label = any(
        map(_BOILERPLATE_HEADING.fullmatch, _ARIA_LABEL.findall(element.attributes))
    )
    return has_boilerplate_label or bool(
        _get_attribute_words(element, without_qualifiers=may_be_wrapper)
        & _BOILERPLATE_WORDS
    )


def _is_site_header(element: Element) -> bool:
    return element.tag == "header" or "header" in _get_attribute_words(element)
