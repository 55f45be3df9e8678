"""Parse a web page into a flat list of text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# A region must exceed this fraction of the page's body text to qualify as main content.
MIN_CONTENT_FRACTION = 0.2


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by parsing behaviour.
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form head header hgroup hr html legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul"
)
_CONTAINER_TAGS = _parse_name_set(
    "article aside body div footer form main nav section td"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IGNORED_TAGS = _parse_name_set(
    "audio button canvas datalist object select svg template video"
)
_IMPLICITLY_CLOSED_TAGS = _parse_name_set("a dd dt li option td th tr")

# Tags, roles and class/id keywords used to classify page regions.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply search share sidebar social sponsor sponsored subscribe toolbar widget"
)
_ARTICLE_WORDS = _parse_name_set("article content entry main post story")
_LAYOUT_WORDS = _parse_name_set("has no with without")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"""|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Page region type inferred from a block's enclosing markup. ``FURNITURE`` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    CONTENT = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A run of text between block-level tags. ``heading`` is its heading level, or 0."""

    text: str
    words: int
    linked_words: int
    zone: Zone
    heading: int


class _Element(NamedTuple):
    """An open element and its inherited state.

    ``box`` identifies the nearest container and is shared by its siblings of the same class.
    ``inner_zone`` comes from the nearest classified element, whereas ``zone`` remains ``FURNITURE``
    for descendants of a boilerplate element.
    """

    tag: str
    box: int = 0
    zone: Zone = Zone.UNMARKED
    inner_zone: Zone = Zone.UNMARKED
    heading: int = 0
    paragraph: bool = False
    linked: bool = False
    hidden: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    blocks = []
    elements = []
    fragments = []
    linked_words = 0
    block_element = None
    for text, element in _iter_visible_text(html):
        if element is not None:
            fragments.append(text)
            linked_words += len(text.split()) if element.linked else 0
            if not text.isspace() and (
                block_element is None or element.zone > block_element.zone
            ):
                block_element = element
        elif fragments:
            if words := "".join(fragments).split():
                num_linked = min(linked_words, len(words))
                blocks.append(
                    Block(
                        " ".join(words),
                        len(words),
                        num_linked,
                        block_element.zone,
                        block_element.heading,
                    )
                )
                elements.append(block_element)
            fragments = []
            linked_words = 0
            block_element = None
    return _infer_zones_from_title(blocks, elements)


def _infer_zones_from_title(
    blocks: list[Block], elements: list[_Element]
) -> list[Block]:
    """Infer content zones from the ``h1`` title, unless one is already marked as content."""
    title_indices = [i for i, block in enumerate(blocks) if block.heading == 1]
    if not title_indices or any(
        blocks[title_index].zone > Zone.UNMARKED for title_index in title_indices
    ):
        return blocks
    title_index = max(
        title_indices,
        key=lambda i: (elements[i].inner_zone, not blocks[i].linked_words),
    )
    zones = {}
    if elements[title_index].inner_zone > Zone.UNMARKED:
        # A boilerplate element around a titled article, such as a page-wide form, is just a wrapper.
        zones = {i: elements[i].inner_zone for i in range(title_index, len(blocks))}
    elif elements[title_index].zone == Zone.UNMARKED:
        zones = dict.fromkeys(
            _find_title_content(title_index, blocks, elements), Zone.CONTENT
        )
    return [
        block._replace(zone=zones.get(i, block.zone)) for i, block in enumerate(blocks)
    ]


def _find_title_content(
    title_index: int, blocks: list[Block], elements: list[_Element]
) -> list[int]:
    """Return block indices for the title and the first container at or after it with enough text."""
    word_counts = [
        (
            block.words - block.linked_words
            if block.zone > Zone.FURNITURE and not block.heading
            else 0
        )
        for block in blocks
    ]
    unmarked_indices = [
        i for i in range(title_index, len(blocks)) if blocks[i].zone == Zone.UNMARKED
    ]
    indices_by_container = defaultdict(list)
    for i in unmarked_indices:
        indices_by_container[elements[i].box].append(i)
    word_threshold = MIN_CONTENT_FRACTION * sum(word_counts)
    for indices in indices_by_container.values():
        if len(indices) > 1 and sum(word_counts[i] for i in indices) > word_threshold:
            span_indices = (
                i for i in unmarked_indices if title_index <= i < indices[-1]
            )
            return [*indices, *(i for i in span_indices if elements[i].paragraph)]
    return []


def _iter_visible_text(html: str) -> Iterator[tuple[str, _Element | None]]:
    """Yield (visible text, enclosing element) pairs. A ``None`` element marks a block boundary."""
    stack = [_Element("")]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        closed_tag = None
        while open_tags[tag] and closed_tag != tag:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1

    for token_index, (text, is_closing, tag, attributes) in enumerate(_tokens(html), 1):
        if text and not stack[-1].hidden:
            yield unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)), stack[-1]
        if tag in _BLOCK_TAGS:
            yield "", None
            close_tag("p")
        elif tag == "br":
            yield " ", stack[-1]
        if is_closing or (tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag):
            close_tag(tag)
        if tag and not is_closing and tag not in _VOID_TAGS:
            stack.append(_create_element(stack[-1], tag, attributes, token_index))
            open_tags[tag] += 1
    yield "", None


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Tokenise HTML into (preceding text, is closing tag, tag name, attributes) tuples."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if attributes.endswith("/") and (tag in _RAW_TEXT_TAGS or tag in _IGNORED_TAGS):
            tag = ""
        elif tag in _RAW_TEXT_TAGS and not slash:
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_match.start() if end_match else len(html)
        yield text, bool(slash), tag, attributes
    yield html[pos:], False, "", ""


def _create_element(
    parent: _Element, tag: str, attribute_text: str, token_index: int
) -> _Element:
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
        attributes.get("style", "")
    )
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    element_zone = _classify_zone(
        tag, set(map(str.lower, _NAME_PART.findall(names))), parent.inner_zone
    )
    zone, inner_zone = parent.zone, parent.inner_zone
    if element_zone == Zone.FURNITURE:
        zone = inner_zone = element_zone
    elif element_zone != Zone.UNMARKED:
        inner_zone = max(inner_zone, element_zone)
        zone = inner_zone if zone != Zone.FURNITURE or tag == "main" else zone
    container_key = attributes.get("class", "" if tag == "section" else token_index)
    return _Element(
        tag,
        (
            hash((parent.box, tag, container_key))
            if tag in _CONTAINER_TAGS
            else parent.box
        ),
        zone,
        inner_zone,
        int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        tag not in ("div", "body") if tag in _BLOCK_TAGS else parent.paragraph,
        parent.linked or (tag == "a" and "href" in attributes),
        parent.hidden or tag in _IGNORED_TAGS or bool(hidden),
    )


def _classify_zone(tag: str, keywords: set[str], parent_zone: Zone) -> Zone:
    """Classify an element by its tag and the keywords in its class, id and role attributes."""
    if tag in ("html", "body"):
        return Zone.UNMARKED
    boilerplate_markers = (
        set()
        if tag == "main" or keywords & _LAYOUT_WORDS
        else keywords & _BOILERPLATE_WORDS
    )
    boilerplate_markers |= _BOILERPLATE_TAGS & {tag}
    # An article's header contains its title, so it is not boilerplate.
    if parent_zone == Zone.ARTICLE:
        boilerplate_markers.discard("header")
    if boilerplate_markers:
        return Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    return Zone.CONTENT if tag == "main" or keywords & _ARTICLE_WORDS else Zone.UNMARKED
