"""Generate synthetic web pages with varied layouts, along with their expected article text."""

import random

from tests.llm.corpus import generate_text

_PAGE_TEMPLATES = [
    "{}",
    '<div class="page layout-with-sidebar">{}</div>',
    '<form id="pageForm"><input type="hidden">{}</form>',
    '<div id="wrapper"><div class="row no-ads">{}</div></div>',
    "<table><tr><td>{}</td></tr></table>",
]
_CONTAINER_TEMPLATES = [
    "<article>{}</article>",
    '<main><article class="post tag-cookies">{}</article></main>',
    "<main>{}</main>",
    '<div id="content">{}</div>',
    '<div class="col-8"><div>{}</div></div>',
]
_BODY_TEMPLATES = [
    "{}",
    "<div>{}</div>",
    "<div><div>{}</div></div>",
    '<div class="entry-content share-enabled">{}</div>',
    '<div class="article-body paywall">{}</div>',
]
_COMMENT_SECTION_TAGS = [
    "<div>",
    '<div id="comments">',
    '<section class="discussion">',
    '<div class="x9">',
]
_COMMENT_TEMPLATES = [
    "<div><p><b>{}</b> <time>12 May</time></p><p>{}</p></div>",
    '<article class="c"><h5>{} wrote:</h5><div>{}</div></article>',
    '<div class="item"><a class="user" href="/u">{}</a><p>{}</p></div>',
]


def generate_page(seed: int) -> tuple[str, str]:
    """Return the HTML of a random page and its expected main text."""
    rng = random.Random(seed)

    def make_words(min_words: int, max_words: int) -> str:
        return generate_text(rng.randrange(10**9), rng.randint(min_words, max_words))

    def make_sentence() -> str:
        return ", ".join(make_words(5, 14) for _ in range(rng.randint(2, 4))) + "."

    def make_links() -> str:
        return "".join(
            f'<li><a href="/{n}">{make_words(1, 6)}</a>'
            for n in range(rng.randint(2, 9))
        )

    def make_inline_boilerplate() -> list[str]:
        return [
            f'<div class="ad-slot">{make_sentence()}</div>',
            f'<div class="related-stories"><h3>{make_words(1, 2)}</h3><ul>{make_links()}</ul></div>',
            f'<div class="newsletter-box"><p>{make_sentence()}<form><button>Go</button></form></div>',
            f"<aside><p>{make_sentence()}</p></aside>",
            f"<script>show('<p>{make_words(3, 5)}</p>')</script>",
        ]

    def make_page_boilerplate() -> str:
        parts = [
            f"<header><h1>{make_words(1, 2)}</h1><nav><ul>{make_links()}</ul></nav></header>",
            f"<div><ul>{make_links()}</ul></div>",
            f'<div class="sidebar-right"><h3>More</h3><p>{make_sentence()}<p>{make_sentence()}</div>',
            f'<div id="cookie-consent"><p>{make_sentence()}</p><button>Agree</button></div>',
            f'<div class="site-footer"><p>{make_sentence()}</p></div>',
        ]
        return "".join(rng.sample(parts + make_inline_boilerplate(), rng.randint(0, 4)))

    def make_block() -> tuple[str, list[str]]:
        phrase = make_words(2, 4)
        first = make_sentence()
        second = make_sentence()
        choices = [
            (f"<p>{first}</p>", [first]),
            (
                f'<p>{first}\n <a href="/">{phrase}</a> &amp; <i>{second}</p>',
                [f"{first} {phrase} & {second}"],
            ),
            (
                f'<section id="social-life"><h2>{phrase}</h2><p>{first}</section>',
                [phrase, first],
            ),
            (f"<ul><li>{phrase}<li>{first}</ul>", [phrase, first]),
            (f"<blockquote><p>{first}<p>{second}</blockquote>", [first, second]),
            (
                f"<figure><img src=x><figcaption>{phrase}</figcaption></figure>",
                [phrase],
            ),
            (rng.choice(make_inline_boilerplate()), []),
        ]
        return rng.choice(choices)

    title, lead = make_words(3, 8), make_sentence()
    blocks = [
        (f"<p>{lead}</p>", [lead]),
        *[make_block() for _ in range(rng.randint(1, 8))],
    ]
    body = rng.choice(_BODY_TEMPLATES).format("".join(markup for markup, _ in blocks))
    comment_template = rng.choice(_COMMENT_TEMPLATES)
    num_comments = rng.randint(2, 30)
    comments = "".join(
        comment_template.format(make_words(1, 2), make_sentence())
        for _ in range(num_comments)
    )
    comment_section = f"{rng.choice(_COMMENT_SECTION_TAGS)}{comments}"
    comment_section += (
        "</section>" if comment_section.startswith("<section") else "</div>"
    )
    comments_inside, comments_after = rng.choice(
        [("", ""), (comment_section, ""), ("", comment_section)]
    )

    article = rng.choice(_CONTAINER_TEMPLATES).format(
        f"<h1>{title}</h1>{body}{comments_inside}"
    )
    content = rng.choice(_PAGE_TEMPLATES).format(
        f"{make_page_boilerplate()}{article}{comments_after}{make_page_boilerplate()}"
    )
    page = f"<html><head><title>{make_words(2, 3)}</title></head><body>{content}</body></html>"
    return page, "\n".join([title, *[line for _, lines in blocks for line in lines]])
