"""Extract the main text of web pages by scoring each page's DOM tree."""

import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from aeromart.llm import page_hints
from aeromart.llm.batches import sanitize_text, with_computed_columns
from aeromart.llm.page_hints import DOUBTFUL, UNLIKELY
from aeromart.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Line, Page, parse_page

_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "caption",
    "figcaption",
    "summary",
}
_TEXT_SIBLING_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "table",
    "figure",
}
_ROOT_TAGS = {"", "html", "body"}
_CONTAINER_TAGS = _ROOT_TAGS | {"main", "article", "section", "div", "center"}
# The non-link text of a navigation line: separators and an optional label such as "Tags:".
_SEPARATORS = re.compile(r"(?:[\w ]{1,20}:)?\W*")
_COMMAS = ",，、،"

# Fraction of a paragraph's score propagated to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 12)
# Multiplier for the scores inside an element, indexed by its boilerplate penalty.
_PENALTY_WEIGHTS = (1, 0.7, 0.1, 0.001)
_DECLARED_CONTENT_FACTOR = 2
_SIBLING_SCORE_RATIO = 0.2
_MENU_LINK_DENSITY = 0.5
# Text shorter than this is not accepted as an article without other evidence.
_SHORT_TEXT_CHARS = 200


class _Article(NamedTuple):
    text: str = ""
    is_declared: bool = False


def extract_main_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, using :func:`main_text`. Does not shuffle.

    A null or empty page, or one without an article, produces an empty text. Pages of any length or
    depth are processed in full and in linear time, even with malformed markup. Rows are processed
    independently, so duplicate rows get the same text and other columns may hold anything; an
    existing ``text`` column is replaced. Empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> dict[str, list[str]]:
        return {"text": [main_text(page) for page in batch.to_pylist()]}

    return with_computed_columns(
        pages_df, sanitize_text(html_col), extract_batch, "text string"
    )


def main_text(html: str) -> str:
    """Return a page's article: one line per block, in document order, with whitespace collapsed.

    Elements that are hidden or marked up as a menu, sidebar or footer are excluded. Each remaining
    paragraph is scored by its length and comma count, weighted by the boilerplate penalties from
    ``page_hints``. Scores propagate to ancestors and are discounted by each ancestor's link
    density. The highest-scoring container is kept (the first on a tie) along with its related
    siblings. Menus, navigation lines and likely boilerplate inside them are removed.

    If the result is short, the page is rescored with relaxed rules: elements that lack an end tag
    or contain a title or an article are not excluded, and no penalty applies to most of the text.
    """
    page = parse_page(html)
    excluded = page_hints.find_excluded_elements(page)
    strict_article = _extract_article(page.without(excluded), relaxed=False)
    if strict_article.is_declared or len(strict_article.text) >= _SHORT_TEXT_CHARS:
        return strict_article.text
    contains_article = page.count(page.tagged("article", "main", "h1"))
    excluded = {
        n for n in excluded if page.elements[n].has_end_tag and not contains_article[n]
    }
    relaxed_text = _extract_article(page.without(excluded), relaxed=True).text
    return (
        relaxed_text
        if len(relaxed_text) >= max(_SHORT_TEXT_CHARS, 2 * len(strict_article.text))
        else strict_article.text
    )


def _extract_article(page: Page, relaxed: bool) -> _Article:
    penalties = page_hints.compute_boilerplate_penalties(page, relaxed)
    scores = _scores(page, penalties)
    if not scores:
        return _Article()
    path = page.path_to(max(scores, key=scores.get))
    article_root = _find_enclosing_article(page, path)
    boilerplate = {node for node, penalty in penalties.items() if penalty >= DOUBTFUL}
    page = _prune_boilerplate(
        page, article_root, {node: penalties[node] for node in boilerplate - set(path)}
    )

    menus = _find_menus(page)
    selected = _expand_to_siblings(page, article_root, scores, menus)
    lines = page.without(menus - selected - set(path)).within(selected).lines
    lines = [line for line in lines if not _is_navigation_line(page, line)]
    if lines and not page.is_heading(lines[0]):
        lines = _find_preceding_title(page, min(selected)) + lines
    text = "\n".join(line.text for line in lines)
    if boilerplate.intersection(path) and len(text) < _SHORT_TEXT_CHARS:
        return _Article()
    is_declared = any(page_hints.declares_content(page.elements[node]) for node in path)
    has_title = any(page.elements[line.block].tag == "h1" for line in lines)
    return _Article(
        text, (is_declared or has_title) and not all(map(page.is_heading, lines))
    )


def _scores(page: Page, penalties: dict[int, int]) -> dict[int, float]:
    weights = [1.0] * len(page.elements)
    for node, element in enumerate(page.elements):
        penalty = min(penalties.get(node, 0), UNLIKELY)
        weights[node] = weights[element.parent] * _PENALTY_WEIGHTS[penalty]

    raw_scores: dict[int, float] = defaultdict(float)
    for _, block, text, *_ in page.lines:
        line_score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + sum(map(text.count, _COMMAS))
        )
        container = (
            page.above(block) if page.elements[block].tag in _PARAGRAPH_TAGS else block
        )
        for ancestor_weight in _ANCESTOR_SCORE_WEIGHTS:
            raw_scores[container] += line_score * weights[block] * ancestor_weight
            if container == 0:
                break
            container = page.above(container)

    # Links in elements that will certainly be pruned do not count toward link density.
    pruned_page = page.without(
        [node for node, penalty in penalties.items() if penalty >= UNLIKELY]
    )

    def compute_score(node: int) -> float:
        is_declared = page_hints.declares_content(page.elements[node])
        factor = _DECLARED_CONTENT_FACTOR if is_declared else 1
        return raw_scores[node] * (1 - pruned_page.link_density(node)) * factor

    return {
        node: compute_score(node) for node in sorted(raw_scores) if page.plain(node)
    }


def _find_enclosing_article(page: Page, path: list[int]) -> int:
    """Find the article enclosing the best container, ``path[0]``, which may be only one section.

    Prefers the nearest ``article`` element, then the nearest element within ``main`` that contains
    the title, then a table, list or quotation that shares a non-root container with the title.
    """
    tags = [page.elements[node].tag for node in path]
    title_counts = page.count(page.tagged("h1"))
    if "article" in tags:
        return path[tags.index("article")]
    path_in_main = path[: tags.index("main") + 1] if "main" in tags else []
    title_parents = {page.above(title) for title in page.tagged("h1")}
    title_siblings = [
        node
        for node, tag, parent, parent_tag in zip(path, tags, path[1:], tags[1:])
        if tag in _TEXT_SIBLING_TAGS
        and parent in title_parents
        and parent_tag not in _ROOT_TAGS
    ]
    return [
        *[node for node in path_in_main if title_counts[node]],
        *title_siblings,
        path[0],
    ][0]


def _prune_boilerplate(
    page: Page, article_root: int, penalties: dict[int, int]
) -> Page:
    """Remove penalized elements, except ``DOUBTFUL`` ones holding most of the article's text.

    To be kept, they must also follow the title and be inside ``main``, if the page has those.
    """
    min_chars = max(page.without(penalties).plain(article_root), _SHORT_TEXT_CHARS)
    in_article = page.at_or_below({article_root})
    title = min(page.tagged("h1"), default=0)
    in_main = page.at_or_below(page.tagged("main") or [0])
    large_nodes = (
        n for n in penalties if penalties[n] < UNLIKELY and page.plain(n) > min_chars
    )
    retained = {
        n
        for n in large_nodes
        if in_article[n] and in_main[n] and page.extent(n)[1].block > title
    }
    return page.without(penalties.keys() - retained)


def _expand_to_siblings(
    page: Page, best_node: int, scores: dict[int, float], menus: set[int]
) -> set[int]:
    """Return the outermost wrapper of ``best_node`` with no other text, plus related siblings."""
    wrapper = [
        n for n in page.path_to(best_node) if page.chars[n] == page.chars[best_node]
    ][-1]
    parent = page.elements[wrapper].parent
    min_score = _SIBLING_SCORE_RATIO * max(scores.values())
    siblings = [
        n for n, element in enumerate(page.elements) if n and element.parent == parent
    ]
    text_siblings = [
        n
        for n in siblings
        if page.chars[n] and page.link_density(n) <= _MENU_LINK_DENSITY
    ]
    parent_tag = page.elements[parent].tag
    has_title = page.count(page.tagged("h1"))[wrapper]
    first_line = page.extent(wrapper)[0] if page.chars[wrapper] else None
    # If the text has no heading, the previous sibling may contain its title and lead paragraph.
    previous_sibling = max(
        (node for node in text_siblings if node < wrapper), default=0
    )
    header = (
        previous_sibling
        if first_line and not page.is_heading(first_line) and not has_title
        else 0
    )
    has_title_sibling = any(page.elements[node].tag == "h1" for node in text_siblings)
    # At the page root, a short sibling with the same structure is more likely to be the footer.
    siblings_are_sections = has_title_sibling and parent_tag not in _ROOT_TAGS
    has_menu = page.count(menus)

    def should_include(node: int) -> bool:
        element = page.elements[node]
        meets_min_score = scores.get(node, 0) >= min_score
        if page.elements[best_node].tag in ("article", "main"):
            is_teaser = page.extent(node)[0].is_link and not (
                first_line and first_line.is_link
            )
            is_article = element.tag == "article" and meets_min_score and not is_teaser
            return element.tag == "h1" or is_article
        if node == header and page.elements[page.extent(node)[0].block].tag == "h1":
            return True
        if element.tag in _TEXT_SIBLING_TAGS or (
            parent_tag == "main" and not has_title
        ):
            return True
        if (
            siblings_are_sections
            or element.tag == "section"
            or "class" in element.attributes
        ):
            if page.chars[wrapper] and page.shape(node) == page.shape(wrapper):
                return True
        is_continuation = (
            node > wrapper
            and page.plain(node) >= _SHORT_TEXT_CHARS
            and not has_menu[node]
        )
        return meets_min_score and (is_continuation or not has_title)

    return {wrapper, *filter(should_include, text_siblings)}


def _find_menus(page: Page) -> set[int]:
    """Find the blocks that are lists of links, including headings that belong only to them."""
    link_counts = page.count(page.anchors)
    return {
        page.with_heading(node)
        for node, element in enumerate(page.elements)
        if link_counts[node] > 1
        and element.tag in BLOCK_TAGS
        and element.tag not in _PARAGRAPH_TAGS
        if page.link_density(node) > _MENU_LINK_DENSITY
    }


def _is_navigation_line(page: Page, line: Line) -> bool:
    """Return whether a line is a row of links, or a standalone link outside any paragraph."""
    tag = page.elements[line.block].tag
    min_links = 1 if tag in _CONTAINER_TAGS else 2 if tag == "p" else None
    return bool(
        min_links and line.links >= min_links and _SEPARATORS.fullmatch(line.unlinked)
    )


def _find_preceding_title(page: Page, container: int) -> list[Line]:
    """Return the nearest non-link ``h1`` line before ``container``, if there is one."""
    titles = [line for line in page.lines if page.elements[line.block].tag == "h1"]
    return [
        line for line in titles if line.block < container and page.plain(line.block)
    ][-1:]
