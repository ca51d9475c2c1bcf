"""A lenient HTML parser that builds a tree of elements and text nodes."""

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML block-level elements, void elements (no content) and raw text elements (content is
# not parsed as markup).
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Maps a start tag to the open blocks it implicitly closes, since their end tags are optional.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
}
_IMPLIED_END_TAGS |= {"tr": _CELL_TAGS | {"tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*)
             (?P<attributes>(?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]* (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REF = re.compile(r"(?<=&#)[0-9]{9,}")


@dataclass(slots=True)
class Element:
    """An HTML element, with the indices of its parent and its nearest block (possibly itself)."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    has_end_tag: bool = False


@dataclass(slots=True)
class TextNode:
    """Decoded text directly inside one element. Nodes with the same ``line`` share a block."""

    text: str
    element: int
    line: int


class Line(NamedTuple):
    """The whitespace-normalized text of a block, or of the part of it between nested blocks.

    ``label`` is the text of a leading inline element, such as a name in bold, if there is one.
    ``links`` is the number of links, and ``unlinked`` is the text outside them.
    """

    number: int
    block: int
    text: str
    label: str
    links: int
    unlinked: str

    @property
    def is_link(self) -> bool:
        """Whether the line consists of a single link."""
        return self.links == 1 and not self.unlinked


class Page:
    """Elements and text nodes in document order. Index 0 is the root; parents precede children."""

    def __init__(self, elements: list[Element], pieces: list[TextNode]):
        self.elements = elements
        self.pieces = pieces

    def without(self, roots: Collection[int]) -> "Page":
        """Return the page without the text in the given subtrees."""
        is_excluded = self.at_or_below(roots)
        return self._with(
            [node for node in self.pieces if not is_excluded[node.element]]
        )

    def within(self, roots: Collection[int]) -> "Page":
        """Return the page with only the text in the given subtrees."""
        is_included = self.at_or_below(roots)
        return self._with([node for node in self.pieces if is_included[node.element]])

    @cached_property
    def lines(self) -> list[Line]:
        """The non-blank lines of the page."""
        lines = []
        nearest_link = self.nearest(self.anchors)
        for _, group in groupby(self.pieces, lambda node: node.line):
            nodes = list(group)
            if text := " ".join("".join(node.text for node in nodes).split()):
                first_node = next(node for node in nodes if node.text.strip())
                block = self.elements[first_node.element].block
                label = first_node.text.strip() if first_node.element != block else ""
                links = {nearest_link[node.element] for node in nodes} - {0}
                unlinked = "".join(
                    node.text for node in nodes if not nearest_link[node.element]
                )
                lines.append(
                    Line(len(lines), block, text, label, len(links), unlinked.strip())
                )
        return lines

    @cached_property
    def chars(self) -> list[int]:
        """The text length of each element's subtree."""
        return self._totals(
            (node.element, len(node.text.strip())) for node in self.pieces
        )

    @cached_property
    def anchors(self) -> list[int]:
        """The indices of ``a`` elements that have an ``href``."""
        return [i for i in self.tagged("a") if "href" in self.elements[i].attributes]

    def plain(self, idx: int) -> int:
        """Return the length of an element's text, excluding links."""
        return self._unlinked[idx]

    def link_density(self, idx: int) -> float:
        """Return the fraction of an element's text that is inside links."""
        return (self.chars[idx] - self.plain(idx)) / max(self.chars[idx], 1)

    def extent(self, idx: int) -> tuple[Line, Line]:
        """Return the first and last line of an element, which must contain text."""
        first_lines, last_lines = self._extents
        container = idx if idx in first_lines else self.elements[idx].block
        return first_lines[container], last_lines[container]

    def shape(self, idx: int) -> tuple[str, ...]:
        """Return a non-empty element's tag, its first line's block tag and its first class."""
        element = self.elements[idx]
        first_block = self.elements[self.extent(idx)[0].block]
        return (
            element.tag,
            first_block.tag,
            *element.attributes.get("class", "").split()[:1],
        )

    def with_heading(self, idx: int) -> int:
        """Return a non-empty element's enclosing block if it only adds a heading, else ``idx``."""
        (first, last), (outer_first, outer_last) = self.extent(idx), self.extent(
            self.above(idx)
        )
        adds_heading = outer_first.number == first.number - 1 and self.is_heading(
            outer_first
        )
        return self.above(idx) if adds_heading and outer_last is last else idx

    def is_heading(self, line: Line) -> bool:
        """Return whether a line is a heading of any level."""
        return self.elements[line.block].tag in HEADING_TAGS

    def tagged(self, *tags: str) -> list[int]:
        """Return the indices of elements with any of the given tags."""
        return [idx for idx, element in enumerate(self.elements) if element.tag in tags]

    def above(self, idx: int) -> int:
        """Return an element's nearest block ancestor. The root maps to itself."""
        return self.elements[self.elements[idx].parent].block

    def path_to(self, idx: int) -> list[int]:
        """Return an element followed by its ancestors, ending at the root."""
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def count(self, indices: Iterable[int]) -> list[int]:
        """For each element, count how many of the given elements are in its subtree."""
        return self._totals((idx, 1) for idx in indices)

    def at_or_below(self, roots: Collection[int]) -> list[bool]:
        """Return a mask of the given elements and their descendants."""
        mask = [False] * len(self.elements)
        for idx in roots:
            mask[idx] = True
        for idx in range(min(roots, default=len(mask)), len(mask)):
            mask[idx] |= mask[self.elements[idx].parent]
        return mask

    def nearest(self, indices: Collection[int]) -> list[int]:
        """Map each element to its nearest ancestor-or-self in ``indices``, or else to the root."""
        ancestors = [0] * len(self.elements)
        for idx in indices:
            ancestors[idx] = idx
        for idx in range(min(indices, default=len(ancestors)), len(ancestors)):
            ancestors[idx] = ancestors[idx] or ancestors[self.elements[idx].parent]
        return ancestors

    def _with(self, pieces: list[TextNode]) -> "Page":
        return self if len(pieces) == len(self.pieces) else Page(self.elements, pieces)

    @cached_property
    def _unlinked(self) -> list[int]:
        return self.without(self.anchors).chars

    @cached_property
    def _extents(self) -> tuple[dict[int, Line], dict[int, Line]]:
        first_lines, last_lines = {}, {}
        for line_by_element, lines in (
            (first_lines, self.lines),
            (last_lines, reversed(self.lines)),
        ):
            for line in lines:
                idx = line.block
                while idx not in line_by_element:
                    line_by_element[idx] = line
                    idx = self.elements[idx].parent
        return first_lines, last_lines

    def _totals(self, amounts: Iterable[tuple[int, int]]) -> list[int]:
        totals = [0] * len(self.elements)
        for idx, amount in amounts:
            totals[idx] += amount
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals


def parse_page(markup: str) -> Page:
    """Parse HTML into a :class:`Page`.

    Missing end tags are inferred and unmatched ones are ignored. Comments, scripts and styles are
    dropped.
    """
    elements, text_nodes = [Element("", {}, 0, 0)], []
    # Also index the open elements by tag, so an end tag never has to scan the stack for its match.
    stack, open_by_tag, line_id = [0], defaultdict(list), 0

    def close_through(idx: int) -> None:
        nonlocal line_id
        while stack[-1] >= idx:
            tag = elements[stack.pop()].tag
            open_by_tag[tag].pop()
            line_id += tag in BLOCK_TAGS

    def current_block() -> int:
        return elements[stack[-1]].block

    for token_type, value, attributes in _tokenize(markup):
        if token_type == "text" or value == "br":
            text_nodes.append(
                TextNode(
                    " " if token_type != "text" else _decode_entities(value),
                    stack[-1],
                    line_id,
                )
            )
        elif token_type == "end":
            line_id += value == "p"
            # An inline end tag does not close a block that is still open inside its element.
            scope_boundary = 0 if value in BLOCK_TAGS else current_block()
            if (
                open_by_tag[value]
                and open_by_tag[value][-1] > scope_boundary
                and value not in ("body", "html")
            ):
                elements[open_by_tag[value][-1]].has_end_tag = True
                close_through(open_by_tag[value][-1])
        else:
            if value in BLOCK_TAGS:
                line_id += 1
                while (
                    tag := elements[current_block()].tag
                ) == "p" or tag in _IMPLIED_END_TAGS.get(value, ()):
                    close_through(current_block())
            elif value == "a" == elements[stack[-1]].tag:
                close_through(stack[-1])
            if value not in _VOID_TAGS and not (
                value == "svg" and attributes.endswith("/")
            ):
                block = len(elements) if value in BLOCK_TAGS else current_block()
                open_by_tag[value].append(len(elements))
                elements.append(
                    Element(value, _parse_attributes(attributes), stack[-1], block)
                )
                stack.append(len(elements) - 1)
    return Page(elements, text_nodes)


def _tokenize(markup: str) -> Iterator[tuple[str, str, str]]:
    position = 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            yield "text", markup[position : match.start()], ""
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in _RAW_TEXT_ENDS and not match["end"]:
            end_match = _RAW_TEXT_ENDS[tag].search(markup, position)
            position = end_match.end() if end_match else len(markup)
        elif tag:
            yield "end" if match["end"] else "start", tag, match["attributes"]
    if position < len(markup):
        yield "text", markup[position:], ""


def _parse_attributes(text: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)}


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references to eight significant digits.

    Python refuses to parse integers with thousands of digits, and an eight-digit value is already
    outside the Unicode range.
    """
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )
