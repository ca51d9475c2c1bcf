"""Heuristics that score how likely each page element is to be boilerplate.

A class or id is never decisive on its own: ``has-sidebar`` may wrap the article, and
``related-work`` may be one of its sections. Names, links, form controls and comment-thread
structure add up to a penalty, which is reduced by signals that the element is content.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from aeromart.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Element, Line, Page

# Penalty levels. At DOUBTFUL or above, an element is dropped unless it holds most of the article.
DOUBTFUL, UNLIKELY = 2, 3

# Tags and ARIA roles that the standards define as separate from a page's main content.
_EXCLUDED_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_EXCLUDED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
# Class and id keywords for ads, comments, possible comments, other boilerplate, article content,
# bylines, and modifiers that only describe a property of an element.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsored".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
_DISCUSSION_WORDS = frozenset("discussion feedback responses thread".split())
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _COMMENT_WORDS).union(
    "banner breadcrumb breadcrumbs consent cookie cookies footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination paywall popup promo related share "
    "sharing sidebar signup social sponsor subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_BYLINE_WORDS = frozenset("author avatar date time user username".split())
_MODIFIER_WORDS = frozenset(
    "category disabled enabled free has no tag with without".split()
)

_CONTENT_TAGS = ("article", "main")
_RECORD_TAGS = ("article", "div", "li", "section")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches just before a long boilerplate keyword that ends a compound name, such as "pagefooter".
_COMPOUND_WORD_BOUNDARY = re.compile(
    f"(?<=[a-z])(?=(?:{'|'.join(sorted(w for w in _BOILERPLATE_WORDS if len(w) > 5))})(?![a-z]))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The heading of a comment section, in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?|\d+ (?:responses?|replies|reply)|leave a (?:reply|comment)",
    re.IGNORECASE,
)
# Words that appear next to a commenter's name. _SIGNATURE also matches a date or time of day.
_ATTRIBUTION = re.compile(r"\b(?:ago|reply|said|says|wrote)\b", re.IGNORECASE)
_SIGNATURE = re.compile(
    r"\d[-./]\d\d?[-./]\d|\d:\d\d|\d,? (?:\w+ )?\d{4}|" + _ATTRIBUTION.pattern,
    re.IGNORECASE,
)
_DATE_ONLY = re.compile(r"[\d\W]*(?:(?<=\d )\w+ \d{4}|\w+\.? \d\d?, \d{4})?[\d\W]*")
_MAX_BYLINE_CHARS = 60
_MAX_PROMPT_CHARS = 400
_TEASER_LINK_DENSITY = 0.25
_THREAD_SHARE = 0.7


class _NameHints(NamedTuple):
    """Signals parsed from an element's classes and id."""

    words: frozenset[str]
    class_doubt: int
    id_doubt: int
    # Word count of the longest name made up only of content keywords, such as "article-body".
    content_words: int
    says_comments: bool


_EMPTY_NAME_HINTS = _NameHints(frozenset(), 0, 0, 0, False)


def find_excluded_elements(page: Page) -> set[int]:
    """Return the indices of elements that are hidden or marked up as menus, footers and similar."""
    in_article = page.at_or_below(page.tagged(*_CONTENT_TAGS))
    link_counts = page.count(page.anchors)
    title_counts = page.count(page.tagged("h1"))
    first_banner = min(page.tagged("header", "nav"), default=len(page.elements))

    def is_site_header(idx: int, element: Element) -> bool:
        words = _parse_name_hints(element).words
        if (
            in_article[idx]
            or words & _CONTENT_WORDS
            or "header" not in {element.tag, *words}
        ):
            return False
        has_page_title = (
            title_counts[idx] == title_counts[0] == 1 and idx > first_banner
        )
        is_content_header = has_page_title or declares_content(
            page.elements[element.parent]
        )
        return link_counts[idx] > 1 or not is_content_header

    def is_excluded(idx: int, element: Element) -> bool:
        attributes = element.attributes
        return (
            element.tag in _EXCLUDED_TAGS
            or is_site_header(idx, element)
            or attributes.get("role") in _EXCLUDED_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or (
                "style" in attributes
                and bool(_HIDDEN_STYLE.search(attributes["style"]))
            )
        )

    return {
        idx for idx, element in enumerate(page.elements) if is_excluded(idx, element)
    }


def declares_content(element: Element) -> bool:
    """Return whether an element's tag, or an entire class name or id, marks it as content."""
    return element.tag in _CONTENT_TAGS or _parse_name_hints(element).content_words > 0


def compute_boilerplate_penalties(page: Page, relaxed: bool) -> dict[int, int]:
    """Return the positive boilerplate penalties, keyed by element index.

    An element with most of the page's text gets at most a minimal penalty if it contains a title or
    declared content, or if ``relaxed`` is set, unless its name or structure indicates comments.
    """
    name_penalties = {}
    for idx, element in enumerate(page.elements):
        hints = _parse_name_hints(element)
        penalty = max(
            hints.class_doubt, hints.id_doubt, DOUBTFUL * (element.tag == "form")
        )
        # Only penalize inline elements for ads: a span named "comment" is part of a code sample.
        is_container = element.tag in BLOCK_TAGS or _is_custom_element(element)
        if (
            penalty
            and page.chars[idx]
            and (is_container or hints.words & _ADVERT_WORDS)
        ):
            name_penalties[idx] = penalty

    penalties = (
        _adjust_name_penalties(page, name_penalties, relaxed) if name_penalties else {}
    )
    for idx in _find_ads_and_notices(page):
        penalties[idx] = max(penalties.get(idx, 0), DOUBTFUL)
    in_boilerplate = page.at_or_below(
        {idx for idx, penalty in penalties.items() if penalty >= DOUBTFUL}
    )
    title_idx = min(page.tagged("h1"), default=len(page.elements))
    # Comments must follow some content: text that is outside boilerplate or comes after a title.
    content_lines = (
        line
        for line in page.lines
        if line.block > title_idx or not in_boilerplate[line.block]
    )
    if first_line := next(
        (line for line in content_lines if not page.is_heading(line)), None
    ):
        comments = [
            i
            for i in name_penalties
            if _parse_name_hints(page.elements[i]).says_comments
        ]
        comments = [
            (idx, 1) for idx in comments if not _name_matches_heading(page, idx)
        ]
        for find_comments in (
            _find_comments_by_heading,
            _find_comment_threads,
            _find_comment_lists,
            _find_nested_articles,
        ):
            comments.extend(find_comments(page))
        for idx, penalty in comments:
            if page.extent(idx)[0].number > first_line.number:
                penalties[idx] = max(penalties.get(idx, 0), 0) + penalty
    return {idx: penalty for idx, penalty in penalties.items() if penalty > 0}


def _adjust_name_penalties(
    page: Page, name_penalties: dict[int, int], relaxed: bool
) -> dict[int, int]:
    """Adjust name-based penalties according to what each element contains."""
    content_counts = page.count(_find_primary_content(page))
    control_counts = page.count(page.tagged("form", "button"))
    adjusted = {}
    for idx, penalty in name_penalties.items():
        element = page.elements[idx]
        hints = _parse_name_hints(page.elements[idx])
        matches_heading = _name_matches_heading(page, idx)
        is_section = element.tag == "section"
        if (
            matches_heading
            and is_section
            and not hints.class_doubt
            and not hints.says_comments
        ):
            penalty = penalty if hints.words & _ADVERT_WORDS else min(penalty, DOUBTFUL)
        is_section = matches_heading or (is_section and not hints.class_doubt)
        if penalty >= DOUBTFUL:
            penalty += (
                page.link_density(idx) > _TEASER_LINK_DENSITY or control_counts[idx] > 0
            )
        penalty -= max(hints.content_words, declares_content(element)) + is_section
        wraps_page = (relaxed or content_counts[idx]) and 2 * page.plain(
            idx
        ) > page.plain(0)
        adjusted[idx] = (
            min(penalty, 1) if wraps_page and not hints.says_comments else penalty
        )
    return adjusted


def _find_primary_content(page: Page) -> list[int]:
    """Return the ``main`` elements, falling back to ``h1``, ``article``, then declared content."""
    for tag in ("main", "h1", "article"):
        if matches := [idx for idx in page.tagged(tag) if page.plain(idx)]:
            return matches
    return [
        idx for idx, element in enumerate(page.elements) if declares_content(element)
    ]


def _name_matches_heading(page: Page, idx: int) -> bool:
    """Return whether a penalized id, or a section's class, repeats the heading like an anchor."""
    hints = _parse_name_hints(page.elements[idx])
    first_line = page.extent(idx)[0]
    max_class_penalty = DOUBTFUL if page.elements[idx].tag == "section" else 0
    is_class_allowed = hints.class_doubt <= (
        0 if hints.says_comments else max_class_penalty
    )
    return (
        is_class_allowed
        and page.is_heading(first_line)
        and hints.words >= _split_name(first_line.text) > set()
    )


def _find_ads_and_notices(page: Page) -> set[int]:
    """Find small containers that start with an ad label or, like a notice, end with a button.

    Containers with a title, code block, table, figure or blockquote are treated as content.
    """
    ad_labels = [line for line in page.lines if line.text.lower() in _ADVERT_WORDS]
    containers = {
        _enclosing_box(page, line.block)
        for line in ad_labels
        if not page.is_heading(line)
    }
    containers = {
        idx for idx in containers if page.extent(idx)[0].text.lower() in _ADVERT_WORDS
    }
    containers |= _find_prompts(page)
    if not containers or not page.tagged("h1", "h2"):
        return set()
    content_counts = page.count(
        page.tagged("h1", "h2", "pre", "table", "figure", "blockquote")
    )
    return {
        idx
        for idx in containers
        if page.elements[idx].tag == "div" and page.chars[idx] <= _MAX_PROMPT_CHARS
        if not content_counts[idx] and not declares_content(page.elements[idx])
    }


def _find_prompts(page: Page) -> set[int]:
    """Find containers that end with a button.

    Skip those that directly follow a heading or have the same shape as a non-prompt sibling.
    """
    candidates = set()
    for button in page.tagged("button"):
        if page.chars[container := _enclosing_box(page, page.elements[button].block)]:
            first_line, last_line = page.extent(container)
            follows_heading = first_line.number and page.is_heading(
                page.lines[first_line.number - 1]
            )
            if last_line.block < button and not follows_heading:
                candidates.add(container)
    if not candidates:
        return candidates

    def sibling_key(idx: int) -> tuple:
        return page.elements[idx].parent, page.shape(idx)

    non_prompt_keys = {
        sibling_key(i)
        for i in page.tagged("div")
        if page.chars[i] and i not in candidates
    }
    return {
        container
        for container in candidates
        if sibling_key(container) not in non_prompt_keys
    }


def _enclosing_box(page: Page, block: int) -> int:
    """Return the block itself if it is a ``div`` with text, otherwise its enclosing block."""
    return (
        block
        if page.elements[block].tag == "div" and page.chars[block]
        else page.above(block)
    )


def _find_comments_by_heading(page: Page) -> Iterator[tuple[int, int]]:
    """Yield (index, penalty) for containers that start with a heading such as "3 comments".

    In the middle of a container, a multi-word comments heading is penalized along with its
    following siblings, up to the next heading of the same or a higher level.
    """
    mid_container_headings = set()
    for line in page.lines:
        if page.is_heading(line) and _COMMENTS_HEADING.fullmatch(line.text):
            if page.extent(container := page.above(line.block))[0] is line:
                yield container, UNLIKELY
            elif " " in line.text:
                mid_container_headings.add(line.block)
    open_heading_tags = {}
    for idx in range(
        min(mid_container_headings, default=len(page.elements)), len(page.elements)
    ):
        tag = page.elements[idx].tag
        parent = page.elements[idx].parent
        if idx in mid_container_headings:
            open_heading_tags[parent] = tag
        elif tag in HEADING_TAGS and tag <= open_heading_tags.get(parent, ""):
            del open_heading_tags[parent]
        if parent in open_heading_tags and page.chars[idx]:
            yield idx, UNLIKELY


def _find_comment_lists(page: Page) -> Iterator[tuple[int, int]]:
    """Yield (index, penalty) for description lists whose terms all look like "Ann said"."""
    terms_by_list = defaultdict(list)
    for line in page.lines:
        if page.elements[line.block].tag == "dt":
            terms_by_list[page.above(line.block)].append(line.text)
    for idx, terms in terms_by_list.items():
        all_attributed = all(
            len(term) <= _MAX_BYLINE_CHARS and _ATTRIBUTION.search(term)
            for term in terms
        )
        if all_attributed and len(terms) > 1 and page.elements[idx].tag == "dl":
            yield page.with_heading(idx), UNLIKELY


def _find_nested_articles(page: Page) -> Iterator[tuple[int, int]]:
    """Yield (index, penalty) for untitled articles inside one with far more text of its own.

    Nested ``article`` elements are the standard HTML markup for comments.
    """
    if len(articles := [idx for idx in page.tagged("article") if page.chars[idx]]) < 2:
        return
    nearest_article = page.nearest(articles)
    own_chars = {idx: page.chars[idx] for idx in articles}
    outer_by_inner = {
        i: outer
        for i in articles
        if (outer := nearest_article[page.elements[i].parent])
    }
    for idx, outer in outer_by_inner.items():
        own_chars[outer] -= page.chars[idx]
    for idx, outer in outer_by_inner.items():
        first_line = page.extent(idx)[0]
        if own_chars[outer] > 2 * page.chars[idx] and (
            first_line.is_link or _is_byline_candidate(page, first_line)
        ):
            yield idx, DOUBTFUL


def _find_comment_threads(page: Page) -> Iterator[tuple[int, int]]:
    """Yield (index, penalty) for same-shaped siblings that each have a byline and body text.

    If the siblings make up most of their container, yield the container instead. They count as
    comments if each has an author or timestamp. Three or more also count as comments or teasers if
    their bylines are links or they are outside the article. Otherwise they get a minimal penalty,
    since they may be recipe steps or a timeline.
    """
    sibling_groups = defaultdict(list)
    for idx in page.tagged(*_RECORD_TAGS):
        if page.chars[idx] and (bylines := _find_bylines(page, idx)):
            sibling_groups[page.elements[idx].parent, page.shape(idx)].append(
                (idx, bylines)
            )
    if not (
        sibling_groups := {
            key: group for key, group in sibling_groups.items() if len(group) > 1
        }
    ):
        return

    byline_elements = [
        i
        for i, element in enumerate(page.elements)
        if _parse_name_hints(element).words & _BYLINE_WORDS
    ]
    byline_counts = page.count(
        [*byline_elements, *page.tagged("address", "cite", "time")]
    )
    article_roots = {*page.tagged("article")[:1], *map(page.above, page.tagged("h1"))}
    article_roots = {
        root for root in article_roots if page.chars[root] > 2 * _MAX_BYLINE_CHARS
    }
    in_article = page.at_or_below(article_roots)
    for (container, _), records in sibling_groups.items():
        bylines = [
            [line for line in lines if _is_byline_candidate(page, line)]
            for _, lines in records
        ]
        all_attributed = all(
            any(byline_counts[idx] or _SIGNATURE.search(line.text) for line in lines)
            for (idx, _), lines in zip(records, bylines)
        )
        all_linked = all(any(line.is_link for line in lines) for lines in bylines)
        is_peripheral = len(records) > 2 and (
            all_linked or (article_roots and not in_article[container])
        )
        fills_container = (
            sum(page.chars[i] for i, _ in records)
            >= _THREAD_SHARE * page.chars[container]
        )
        container_start = page.extent(container)[0]
        records_start = page.extent(records[0][0])[0]
        has_no_intro = records_start.number - container_start.number <= page.is_heading(
            container_start
        )
        for idx in (
            [page.with_heading(container)]
            if fills_container and has_no_intro
            else dict(records)
        ):
            yield idx, UNLIKELY if all_attributed or is_peripheral else 1


def _find_bylines(page: Page, record: int) -> list[Line]:
    """Return a record's first, second and last lines if they are short and not sentences.

    A record that starts with an unlinked title is a section and has no bylines.
    """
    first_line, last_line = page.extent(record)
    if _is_title(page, first_line) and not first_line.is_link:
        return []
    if first_line is last_line:
        is_labelled = (
            0 < len(first_line.label) <= _MAX_BYLINE_CHARS < len(first_line.text)
        )
        return [first_line._replace(text=first_line.label)] if is_labelled else []
    return [
        line
        for line in {first_line, page.lines[first_line.number + 1], last_line}
        if len(line.text) <= _MAX_BYLINE_CHARS and line.text[-1] not in ".!?"
    ]


def _is_byline_candidate(page: Page, line: Line) -> bool:
    return not _is_title(page, line) and not _DATE_ONLY.fullmatch(line.text)


def _is_title(page: Page, line: Line) -> bool:
    return page.elements[line.block].tag in ("h1", "h2", "h3")


def _is_custom_element(element: Element) -> bool:
    """The tag of a custom element, such as ``site-footer``, is a name like any class."""
    return "-" in element.tag


def _parse_name_hints(element: Element) -> _NameHints:
    attributes = element.attributes
    custom_tag = element.tag if _is_custom_element(element) else ""
    if not (attributes or custom_tag) or element.tag in ("html", "body"):
        return _EMPTY_NAME_HINTS
    element_id = "" if element.tag in HEADING_TAGS else attributes.get("id", "")
    classes = f"{custom_tag} {attributes.get('class', '')} {attributes.get('itemprop', '')}".split()
    if not element_id and not classes:
        return _EMPTY_NAME_HINTS
    word_sets = [_split_name(name) for name in [element_id, *classes]]
    id_penalty, *class_penalties = map(_name_penalty, word_sets)
    non_modifier_sets = [
        words for words in word_sets if words and not words & _MODIFIER_WORDS
    ]
    return _NameHints(
        frozenset().union(*non_modifier_sets),
        max(class_penalties, default=0),
        id_penalty,
        content_words=max(
            (len(words) for words in non_modifier_sets if words <= _CONTENT_WORDS),
            default=0,
        ),
        says_comments=any(
            words & (_COMMENT_WORDS | _DISCUSSION_WORDS) for words in non_modifier_sets
        ),
    )


def _name_penalty(words: frozenset[str]) -> int:
    """Return a name's penalty: highest for ads or pure boilerplate, lowest with a modifier word."""
    if words.isdisjoint(_BOILERPLATE_WORDS) and words.isdisjoint(_DISCUSSION_WORDS):
        return 0
    if words & _MODIFIER_WORDS:
        return 1
    return (
        UNLIKELY if words <= _BOILERPLATE_WORDS or words & _ADVERT_WORDS else DOUBTFUL
    )


def _split_name(name: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in _NAME_WORD.findall(_COMPOUND_WORD_BOUNDARY.sub(" ", name))
    )
