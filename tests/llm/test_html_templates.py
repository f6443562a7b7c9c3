"""Tests that main-text extraction recovers known articles from generated pages. All sites are synthetic."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm.html_templates import extract_main_text
from riskloom.llm.html_tokens import tokenize_page
from riskloom.sources.tables import create_small_df
from tests.llm.corpus import collect_sorted_by_id, random_text

LAYOUTS = {
    "semantic": '<header>{noise}</header><div class="ad">{noise}</div><article><header><h1>{title}</h1></header>{body}'
    '<section id="comments"><p>{noise}</p></section></article><aside>{noise}</aside><footer>{noise}</footer>',
    "nameless": '<div class="a1">Welcome to our site<div class="a2">{noise}</div></div><div class="b post-{number}">'
    '<h1>{title}</h1><div class="c">{body}<p>Thanks for reading.</p><div class="d">Tell a friend</div></div>'
    '<div class="e"><div class="f"><p>{noise}</p></div><div class="f"><p>{noise} {noise}</p></div></div></div>',
    "table": '<table><tr><td class="l">{noise}<td class="m"><h1>{title}</h1>{body}<tr><td>Since 1999</table>',
}


def extract_pages(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return collect_sorted_by_id(
        extract_main_text(
            create_small_df(spark, rows, "page_id bigint, url string, html string")
        ),
        "page_id",
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n\t c &amp;lt; &#233;&nbsp;d<p>e<br>f",
            ["ab c &lt; é d", "e", "f"],
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><STYLE>p{}</STYLE><title>no</title>yes',
            ["yes"],
        ),
        (
            '<p title="a>b">1 < 2</i></div> and on</p><script>never closed',
            ["1 < 2 and on"],
        ),
        ("<nav><ul><li>no<li>no</nav><p hidden>no<p>yes<form>no</form>", ["yes"]),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p><a href="/c">yes</a></p>',
            ["yes"],
        ),
        (
            '<div class="has-sidebar"><div class="sidebar">no</div>yes</div><form><main>too',
            ["yes", "too"],
        ),
        (
            '<p>a <span class="ad">no <span>no</span> no</span>b<i hidden>no<p>c<img class="ad">d',
            ["a b", "cd"],
        ),
        ("<div>" * 5000 + f"deep &#{'9' * 5000};", ["deep �"]),
    ],
    ids=[
        "inline",
        "raw text",
        "broken",
        "furniture",
        "links",
        "wrappers",
        "inline adverts",
        "extreme",
    ],
)
def test_tokenize_page_extracts_text_blocks(html, blocks):
    assert [
        token.text
        for token in tokenize_page(html)
        if token.text and token.hinted_at is None
    ] == blocks


@pytest.mark.parametrize("is_huge", [False, True])
def test_extracts_articles_using_site_templates(request, spark, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng, pages, articles = random.Random(19), [], []
    for page_id in range(60):
        layout = list(LAYOUTS)[page_id % len(LAYOUTS)]
        blocks = [
            random_text(rng, 5),
            *(random_text(rng, 40) for _ in range(rng.randint(1, 5))),
        ]
        blocks += ["A line that most articles quote."] * (page_id % 4 > 0)
        body = "".join(f"<p>{block}</p>" for block in blocks[1:])
        html = LAYOUTS[layout].format(
            title=blocks[0], body=body, noise=random_text(rng, 15), number=page_id
        )
        pages.append((f"https://{layout}.example/{page_id}", html))
        articles.append("\n".join(blocks))
    actual = extract_pages(spark, pages + pages[1:2] * 30)
    assert [row["text"] for row in actual] == articles + articles[1:2] * 30
    assert all(
        row["has_template"] and row["n_chars"] == len(row["text"]) for row in actual
    )


def test_pages_without_a_usable_template(spark):
    standalone_html = "<div>Site</div><article><h1>Title</h1><p>Body 😀</p></article><article>Teaser</article>"
    duplicate_pages = [
        (
            "http://copies.example/",
            f"<nav>{i}</nav><article><p>Always this</p></article>",
        )
        for i in range(6)
    ]
    pages = [
        (None, standalone_html),
        ("http://a.example/", "<p>Only</p>"),
        ("http://a.example/", None),
        ("", "<nav>Menu</nav>"),
    ]
    texts = [row["text"] for row in extract_pages(spark, pages + duplicate_pages)]
    assert texts == ["Title\nBody 😀", "Only", "", ""] + ["Always this"] * 6


def test_keeps_article_despite_boilerplate_attributes_and_forms_for_any_page_count(
    spark,
):
    wrappers = [
        '<div class="content sidebar-right"><article>{}</article><div class="sidebar">{}</div></div>',
        '<article class="post comments-open">{}</article><div id="comments"><article>{}</article></div>',
        "<form><div>{}</div><form>{}</form></form>",
    ]
    article_template = '<h1>{}</h1><h2>{}</h2><p>{}<section id="social-impact"><h2>{}</h2><p>{}</section>'
    rng, pages, articles = random.Random(20), [], []
    for index, wrapper in enumerate(wrappers):
        for n_pages in (1, 2, 4, 5, 8):
            for _ in range(n_pages):
                blocks = [
                    random_text(rng, 5),
                    "Ingredients",
                    random_text(rng, 40),
                    "Method",
                    random_text(rng, 40),
                ]
                html = wrapper.format(
                    article_template.format(*blocks), random_text(rng, 20)
                )
                pages.append((f"http://h{index}x{n_pages}.example/", html))
                articles.append("\n".join(blocks))
    assert [row["text"] for row in extract_pages(spark, pages)] == articles


def test_extracts_same_text_without_attributes_or_semantic_tags(spark):
    rng = random.Random(21)
    semantic_htmls = []
    articles = []
    for _ in range(8):
        blocks = [
            random_text(rng, 5),
            *(random_text(rng, 60) for _ in range(rng.randint(3, 6))),
        ]
        comments = "".join(
            f'<div class="comment"><p>{random_text(rng, 40)}</div>'
            for _ in range(rng.randint(1, 5))
        )
        semantic_htmls.append(
            f'<header>Our site</header><div class="ad">{random_text(rng, 12)}</div><main><article><h1>{blocks[0]}</h1><p>'
            f'{"<p>".join(blocks[1:])}<div class="share">Tell a friend</div></article><section id="comments">{comments}'
            f"</section></main><aside>{random_text(rng, 20)}</aside><footer>We use cookies</footer>"
        )
        articles.append("\n".join(blocks))
    stripped_htmls = [
        re.sub(
            "(?<=[</])(div|header|main|article|section|aside|footer)[^>]*", "div", html
        )
        for html in semantic_htmls
    ]
    sites = [
        ("http://named.example/", semantic_htmls),
        ("http://bare.example/", stripped_htmls),
        (None, stripped_htmls),
    ]
    texts = [
        row["text"]
        for row in extract_pages(
            spark, [(url, html) for url, htmls in sites for html in htmls]
        )
    ]
    assert texts[:16] == articles * 2 and all(
        "We use cookies" in text for text in texts[16:]
    )


def test_drops_trailing_text_whose_occurrence_vector_matches_an_ancestor(spark):
    rng, htmls = random.Random(22), []
    for _ in range(12):
        trailing_blocks = [
            '<div class="a">Always</div>',
            f'<div class="b">{rng.choice(["Often"] * 3 + ["Seldom"])}</div>',
        ]
        trailing_blocks += ['<div class="c">Optional</div>'] * rng.randint(0, 3)
        htmls.append(
            f"<article><p>{random_text(rng, 80)}</p>{''.join(trailing_blocks)}</article>"
        )
    pages = [tokenize_page(html) for html in htmls]
    counts_by_page = [Counter(node.token for node in page) for page in pages]
    parents = {node.token: node.parent for page in pages for node in page}

    def is_boilerplate(token, ancestor):
        is_match = (
            all(counts[token] == counts[ancestor] for counts in counts_by_page)
            and 2 * sum(token in counts for counts in counts_by_page) >= 12
        )
        return (
            is_match or ancestor in parents and is_boilerplate(token, parents[ancestor])
        )

    expected = [
        [
            node.text
            for node in page
            if node.text and not is_boilerplate(node.token, node.parent)
        ]
        for page in pages
    ]
    assert {text for blocks in expected for text in blocks[1:]} == {"Often", "Seldom"}
    actual = extract_pages(spark, [("http://a.example/", html) for html in htmls])
    assert [row["text"].split("\n") for row in actual] == expected
