"""Tests for extracting main text by removing per-host boilerplate. All sites and pages are synthetic."""

import random

import pytest

from stockgap.llm.dom import align, parse_page
from stockgap.llm.runtime import BROADCAST_BYTES_KEY
from stockgap.llm.wrappers import extract_main_text
from tests.compare import collect_rows
from tests.llm.corpus import random_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_unmarked_boilerplate_page(page_index, paragraphs):
    """Build a page with static, rotating and optional boilerplate that no tag or attribute identifies."""
    optional_banner = (
        "<div><h4>Closed on Sunday</h4></div>" if page_index % 3 == 0 else ""
    )
    article_html = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<body>{optional_banner}<div class=x1>Welcome to our site</div><div><div>Tip {page_index % 2}</div>"
        f"<div>{article_html}</div></div><div>Made by us</div>"
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_removes_boilerplate_and_keeps_page_specific_text(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_KEY: broadcast_bytes})
    rng = random.Random(1)
    articles = [
        [*(random_text(rng, 2) for _ in range(1 + n % 4)), "The end."]
        for n in range(12)
    ]
    cases = [
        (
            f"https://News.example.com:80/{n}",
            make_unmarked_boilerplate_page(n, article),
            "\n\n".join(article),
        )
        for n, article in enumerate(articles)
    ]
    cases += [
        (f"http://copies.example.org/{n}", "<p>One story", "One story")
        for n in range(5)
    ]
    cases += [
        ("http://other.example.net", "<div>Made by us</div>", "Made by us"),
        (None, "<p>No address", "No address"),
        ("https://news.example.com/null", None, ""),
        ("https://news.example.com/empty", "", ""),
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)] + [
        (None, *cases[0])
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    assert collect_rows(extract_main_text(pages_df)) == [
        (page_id, url, text) for page_id, url, _, text in rows
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; &#x41;\n <b>b<br>c<p>d</b>e</p>", ["a &amp; A b c", "de"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<nav>n</nav><div class='top ad'>a</div><p>x</p><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "out<article><header><h1>T</h1></header>x<div id=comments>c</div></article>",
            ["T", "x"],
        ),
        (
            "<form class=has-sidebar><main><p>x<span hidden>h</span><button>b</button>",
            ["x"],
        ),
        (
            "<ul><li><a>Home</a><li><a>Shop</a></ul><p>See <a>this</a> too",
            ["See this too"],
        ),
        ("<aside><article><h1>Teaser</h1></article></aside><p>x", ["x"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d</div>", ["a", "b", "c", "d"]),
        ("<div><i>" * 5000 + "deep", ["deep"]),
        ("<p>x" * 20_000 + "<a href='", ["x"] * 20_000),
    ],
    ids=range(10),
)
def test_extracts_body_blocks_using_markup_only(html, blocks):
    assert [text for _, text in parse_page(html).body_blocks()] == blocks


def test_tree_alignment_preserves_order_and_prefers_larger_match():
    template = parse_page("<div><h1></h1><p></p></div><footer></footer>").skeleton
    page = parse_page(
        "<div></div><div><h1></h1><ul></ul><p></p></div><footer></footer>"
    ).skeleton
    assert align(page, template) == ["0", "0/div", "1", "2", "1/ul", "3", "4"]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
