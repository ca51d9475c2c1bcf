"""Test main-text extraction, using synthetic pages and deliberately malformed HTML."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aeromart.llm import queries
from aeromart.llm.extraction import extract_main_text, main_text
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    generate_text,
    read_sample_rows,
)
from tests.llm.layouts import generate_page
from tests.support import sort_rows, collect_sorted

ONE, TWO, THREE = (
    f"{generate_text(seed, 20)}, and more, {generate_text(seed + 9, 20)}."
    for seed in range(3)
)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
FRAGMENTS = '<p> </p> <div> </div> <li> <a </a> <b> </b> > = " x <!-- &'.split()
FRAGMENTS += "<h1> <h2> <main> <article> <form> <nav> <time> Comments".split()
FRAGMENTS += "<button> </button> <dl> <dt> <dd> <site-footer> <header> </article> Ads said".split()
FRAGMENTS += ["<h3>2 Comments</h3>", "<section id=cookies>", "<h2>Cookies</h2>"]
FRAGMENTS += [
    "<a href=x>",
    "<span class=ad>",
    "<div class=share-box>",
    "<div id=comments>",
    ONE,
]
BOILERPLATE_BLOCKS = [
    f"<nav><ul>{LINKS}</ul></nav>",
    f"<div><ul>{LINKS}</ul></div>",
    "<header><h1>The site</h1><p>All the news</p></header>",
    f"<aside><p>{THREE}</p></aside>",
    f'<div class="left-sidebar"><p>{THREE}</p></div>',
    '<div id="cookieNotice"><p>We use cookies, as all do.</p></div>',
    f'<section class="comments">{f"<article><p>{THREE}</p></article>" * 9}</section>',
    "<form><label>Mail</label><input><button>Send</button></form>",
    '<script>document.write("</p><p>no")</script><style>p { color: red }</style><!-- <p>no -->',
    '<p style="display: none">unseen</p><div role="alert">Closing soon</div>',
    "<footer>&copy; us</footer>",
]


@pytest.mark.parametrize("around", BOILERPLATE_BLOCKS)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_around_article(around, container):
    article = f"<{container}><h1>Title</h1><p>{ONE}<div class=ad>Buy!</div><p>{TWO}</{container}>"
    page = f"<html><head><title>No</title></head><body>{around}{article}{around}</body></html>"
    assert main_text(page) == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a <b>b</b>c\n\t&amp;lt; &#233;&nbsp;d<br>e</p><P>f < g",
            "a bc &lt; é d e\nf < g",
        ),
        (
            "<div>a<ul><li>b<li>c<ol><li>d</ol></ul>e<table><tr><td>f<td>g</div>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ('<p title="a > b">a</span></div>b<p>c<a href="never closed', "ab\nc"),
        (
            f"<article><h1>T</h1><section><p>{ONE}<p>{TWO}</section><p>End",
            f"T\n{ONE}\n{TWO}\nEnd",
        ),
        (
            f"<article><header><h1>T</h1></header><p><a href=x>Link</a><p>{ONE}",
            f"T\nLink\n{ONE}",
        ),
        (
            f'<form><div class="has-sidebar"><h1>T</h1><p>{ONE}</div></form>',
            f"T\n{ONE}",
        ),
        (
            f"<h1>T</h1><div><p>{ONE}<p>{ONE}<p>{ONE}</div><div>Ad</div>",
            f"T\n{ONE}\n{ONE}\n{ONE}",
        ),
        (f"<div><p>{ONE}<p>{ONE}</div><div><p>{TWO}</div>", f"{ONE}\n{ONE}\n{TWO}"),
        (f"<nav>{LINKS}</nav><footer>Us</footer>", ""),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=range(11),
)
def test_handles_block_elements_and_malformed_markup(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "heading", ["Comments", "12 Kommentare", "Comments (3)", "Leave a Reply"]
)
def test_detects_unmarked_comments_by_heading(heading):
    comments = f"<div><h3>{heading}</h3>{f'<p>{THREE}' * 9}</div>"
    assert main_text(f"<div><h1>T</h1><p>{ONE}</div>{comments}") == f"T\n{ONE}"


def test_keeps_article_section_titled_comments():
    page = f"<div><p>{ONE}<h2>Comments</h2><p>{TWO}</div>"
    assert main_text(page) == f"{ONE}\nComments\n{TWO}"


def test_keeps_article_with_layout_class_and_long_comments():
    article = f'<article class="tag-social"><h1>T</h1><p>{ONE}</article>'
    comments = f'<div itemprop="comment"><p>{THREE}</div>' * 9
    assert (
        main_text(f'<div class="with-sidebar">{article}</div>{comments}') == f"T\n{ONE}"
    )


def test_removes_inline_ads_and_keeps_other_spans():
    page = f'<p>{ONE} <span class="ad">Buy!</span> <span class="comment">kept</span>'
    assert main_text(page) == f"{ONE} kept"


BODY = f"<p>{ONE}</p><p>{TWO}</p>"
COMMENTS_HTML = f"<p>{THREE}</p>" * 5
TEASER = f"<article><h3><a href=x>Another story</a></h3><p>{THREE}</article>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout has-sidebar"><article><h2>T</h2>{BODY}</article></div><p>(c) us',
        f'<form id="aspnetForm"><input><div id="content"><h2>T</h2>{BODY}</div></form>',
        f"<form><div><h2>T</h2>{BODY}</div></form><div>(c) us</div>",
        f'<h1>T</h1><article class="post category-social">{BODY}</article>',
        f'<article><h1>T</h1><div class="entry-content share-enabled">{BODY}</div></article>',
        f'<article><h1>T</h1><div class="article-body paywall">{BODY}</div></article>',
        f'<article><h1>T</h1><div class="paywall">{BODY}</div></article>',
        f'<div><h1>T</h1></div><div><div class="social-wrap">{BODY}</div></div>',
        f'<article><h1>T</h1><p>{ONE}<section id="related-work"><p>{TWO}</section></article>',
        f'<div><h1>T</h1>{BODY}</div><div id="embedded_thread">{COMMENTS_HTML}</div>',
        f'<main><h1>T</h1>{BODY}<div class="discussion">{COMMENTS_HTML}</div></main>',
        f'<article><h1>T</h1>{BODY}<div><div class="responses">{COMMENTS_HTML}</div></div></article>',
        f"<nav><ul>{LINKS}</ul><div><h2>T</h2>{BODY}</div>",
        f'<div aria-hidden="true"><main><h1>T</h1>{BODY}</main></div><dialog>Agree?</dialog>',
        f'<div class="post"><header><h1>T</h1></header><div class="body">{BODY}</div></div>',
        f'<main><h1>T</h1><div class="a"><p>{ONE}</div><div class="b"><p>{TWO}</div></main>',
        f"<div><p>We, too, use cookies.</div><div><h1>T</h1>{BODY}</div><div><p>Ann, Bo, Cy.</div>",
        f"<article><h1>T</h1>{BODY}<div><h3>Share this</h3><ul>{LINKS}</ul></div></article>",
        f"<main><article><h1>T</h1>{BODY}</article><section><h2>More</h2>{TEASER * 9}</section>",
        f'<div><h1>T</h1>{BODY}</div><div class="sidebar"><div class="text">{COMMENTS_HTML}</div></div>',
    ],
    ids=range(20),
)
def test_extracts_article_despite_misleading_attributes_and_unclosed_tags(page):
    assert main_text(page) == f"T\n{ONE}\n{TWO}"


COMMENT_TEXT = "Well put, thank you."
UNMARKED_BOILERPLATE = {
    "advert label": "<div><span>Advertisement</span><iframe src=a></iframe></div>",
    "labelled advert": "<div><p>Sponsored</p><p>Shoes, cheap, today.</p></div>",
    "lone link": '<div><a href="/next"><b>Next:</b> another story</a></div>',
    "row of links": "<p><a href=a>Privacy</a> | <a href=b>Terms</a></p>",
    "labelled row": "<p>Tags: <a href=a>boats</a>, <a href=b>harbours</a></p>",
    "prompt": "<div><p>Get our stories by mail.</p><input><button>Go</button></div>",
    "prompt with a bar": "<div><p>We use cookies.</p><div><button>Agree</button></div></div>",
    "counted comments": f"<h3>2 Comments</h3><h4>Ann</h4><p>{THREE}</p><p>{COMMENT_TEXT}</p>",
    "signed list": f"<dl><dt>Ann said...<dd>{THREE}<dt>Bo said...<dd>{COMMENT_TEXT}</dl>",
    "custom element": "<site-footer><p>Copyright, us.</p></site-footer>",
    "joined name": f'<div id="rightsidebar"><p>{COMMENT_TEXT}</p></div>',
}


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize(
    "insert", UNMARKED_BOILERPLATE.values(), ids=UNMARKED_BOILERPLATE
)
def test_detects_boilerplate_inside_article_by_structure(insert, container):
    assert (
        main_text(f"<{container}><h1>T</h1>{BODY}{insert}</{container}>")
        == f"T\n{ONE}\n{TWO}"
    )


@pytest.mark.parametrize(
    "insert, text",
    [
        ("<div><pre>make all</pre><button>Copy</button></div>", "make all"),
        ("<div><button>Show</button><p>The answer.</p></div>", "The answer."),
        (
            "<h2>More</h2><div><p>Its text.</p><button>Like</button></div>",
            "More\nIts text.",
        ),
        ("<div><h2>Advertising</h2><p>It pays.</p></div>", "Advertising\nIt pays."),
        ("<ul><li>Ads<li>Sales</ul><p>ad</p>", "Ads\nSales\nad"),
        ("<p>See <a href=a>this</a> and <a href=b>that</a>.</p>", "See this and that."),
        (
            "<dl><dt>1.2.3<dd>Mended.<dt>1.2.4<dd>Again.</dl>",
            "1.2.3\nMended.\n1.2.4\nAgain.",
        ),
        (
            '<section id="cookies"><h2>Cookies</h2><p>Bake them.</section>',
            "Cookies\nBake them.",
        ),
        (
            "<h2>2 Comments</h2><p>Gone.</p><h2>Sources</h2><p>A book.</p>",
            "Sources\nA book.",
        ),
        ("<article><h2>Part two</h2><p>More.</p></article>", "Part two\nMore."),
        ('<div class="commentary"><p>Our view.</p></div>', "Our view."),
    ],
    ids=range(11),
)
def test_keeps_content_that_resembles_boilerplate(insert, text):
    assert (
        main_text(f"<article><h1>T</h1>{BODY}{insert}</article>")
        == f"T\n{ONE}\n{TWO}\n{text}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{LINKS}</nav><div><header><h1>T</h1></header><div>{BODY}</div></div>",
        f"<article><h1>T</h1>{BODY}{f'<article><p>{COMMENT_TEXT}</article>' * 2}</article>",
        f"<main><article><h1>T</h1>{BODY}</article>{TEASER}</main>",
        f'<main><a href="#text">Skip to content</a><h1>T</h1>{BODY}</main>',
        f"<div><p>{'We, too, ' * 20}</p><button>Agree</button></div><div><h2>T</h2>{BODY}</div>",
        f"<div><h1>T</h1>{BODY}</div><div><h4>About</h4><p>{THREE}</p><ul>{LINKS}</ul></div>",
        f"<div><h1>T</h1><div><p>{ONE}</div><div><p>{TWO}</p><button>Like</button></div></div>",
    ],
    ids=range(7),
)
def test_finds_article_boundaries_without_class_or_id(page):
    assert main_text(page) == f"T\n{ONE}\n{TWO}"


def test_long_table_cell_is_not_selected_as_article():
    page = f"<div><h1>T</h1><p>Intro.</p><table><tr><td>A<td>{ONE}<tr><td>B<td>short</table></div>"
    assert main_text(page) == f"T\nIntro.\nA\n{ONE}\nB\nshort"


def test_keeps_lead_paragraph_next_to_title():
    page = f"<div><div><h1>T</h1><p>The lead.</p></div><div>{BODY * 3}</div></div>"
    assert main_text(page) == "\n".join(["T", "The lead.", *[ONE, TWO] * 3])


@pytest.mark.parametrize("block", ["<p>{}</p>", "{}"])
def test_selects_siblings_of_outermost_wrapper(block):
    long_block, short_block = (
        f"<div><div>{block.format(text)}</div></div>" for text in (ONE * 4, "The end.")
    )
    assert (
        main_text(f"<main><h1>T</h1>{long_block}{short_block}</main>")
        == f"T\n{ONE * 4}\nThe end."
    )


@pytest.mark.parametrize(
    "record",
    [
        "<div><div><b>Reader {}</b> <time>May</time></div><p>{}</p></div>",
        "<li><p>{1}</p><p>Ann, {0} days ago</p></li>",
        '<div><a href="/people">reader{}</a><p>{}</p></div>',
        "<div><div>Ann</div><div>{} days ago</div><p>{}</p></div>",
        '<div><span class="author">Reader {}</span> {}</div>',
    ],
)
def test_detects_unmarked_comments_by_repeated_structure(record):
    thread = "".join(record.format(n, THREE) for n in range(40))
    page = f"<article><h1>T</h1>{BODY}<div><h3>Your views</h3><div>{thread}</div></div></article>"
    assert main_text(page) == f"T\n{ONE}\n{TWO}"


def test_repeated_steps_and_discussion_section_are_not_treated_as_comments():
    steps = "".join(f"<div><div>Step {n}</div><p>{TWO}</div>" for n in range(3))
    section = f'<section id="discussion"><h2>Discussion</h2><p>{THREE}</section>'
    expected = ["T", ONE, *[f"Step {n}\n{TWO}" for n in range(3)], "Discussion", THREE]
    assert main_text(f"<article><h1>T</h1><p>{ONE}{steps}{section}") == "\n".join(
        expected
    )


@pytest.mark.parametrize(
    "date", ["March 3, 1999", "3 March 1999", "1999-03-03", "10:30"]
)
def test_timeline_is_not_treated_as_comment_thread(date):
    events = f"<ul>{f'<li><time>{date}</time> {TWO}' * 3}</ul>"
    expected = ["T", ONE, *[f"{date} {TWO}"] * 3]
    assert main_text(f"<article><h1>T</h1><p>{ONE}{events}") == "\n".join(expected)


def test_extracts_articles_from_generated_layouts():
    for seed in range(3000):
        page, article = generate_page(seed)
        assert main_text(page) == article, seed


def test_selects_first_container_on_tie():
    first, second = (
        f"<section><main><p>{letter * 300}</main>x</section>" for letter in "ab"
    )
    assert main_text(first + second) == "a" * 300


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f'<nav>{LINKS}</nav><div class="ad">Buy, now!</div><aside>{ONE}</aside>'
        )
        == ""
    )


def test_decodes_zero_padded_character_references():
    assert (
        main_text(f"<p>&#{'0' * 5000}233;&#x{'0' * 5000}e9;&#{'0' * 99};") == "éé\ufffd"
    )


@pytest.mark.parametrize(
    "page",
    [
        "<b><div>" + "<i>" * 150_000 + "</b>" * 150_000,
        '<div class="share"><h2>Comments</h2><p>x' * 20_000,
        "<div><b>Ann says</b><p>x</div>" * 30_000,
        "<a b='" * 150_000,
    ],
    ids=range(4),
)
def test_parses_large_pathological_markup_within_time_limit(page):
    start_time = time.process_time()
    main_text(page)
    assert time.process_time() - start_time < 15


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_output_lines_are_non_empty_and_whitespace_normalized(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, sample):
    def build_expected_row(page_id, url, page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.S)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        return page_id, url, text, len(text)

    pages = read_sample_rows(sample, "pages", "page_id", "url", "html")
    assert collect_sorted(queries.page_main_text(spark, sample)) == sort_rows(
        build_expected_row(*p) for p in pages
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>line" * 20_000
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, nested_html, None),
        (3, long_html, ""),
        (3, long_html, ""),
    ]
    schema = "page_id long, html string, text string"
    result_df = extract_main_text(documents(spark, rows, schema))
    long_text = "\n".join(["line"] * 20_000)
    expected = [(1, ""), (2, ""), (3, long_text), (3, long_text), (None, "deep")]
    assert collect_sorted(result_df.select("page_id", "text")) == expected
    assert preserves_extra_columns(result_df)
    assert extract_main_text(documents(spark, [], schema)).isEmpty()
