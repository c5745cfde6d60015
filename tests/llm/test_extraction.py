"""Tests for main text extraction from web pages. All pages are synthetic."""

import html
import re

import pytest

from logstencil.llm import queries
from logstencil.llm.extraction.main_text import extract_main_text
from logstencil.llm.extraction.outline import parse_outline
from logstencil.llm.tables import SCHEMAS
from logstencil.runtime.literals import create_literal_df
from tests.llm.corpora import add_noise_rows_and_columns, make_random_text
from tests.support.compare import assert_same_rows

NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4))


def extract_best_blocks(page: str) -> list[str]:
    blocks, containers = parse_outline(page)
    best_container = max(containers, key=lambda container: container.score)
    return blocks[best_container.start : best_container.stop]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>Home</nav><header><h1>Site</h1></header><aside>More</aside><footer>End</footer>",
        "<script>var end = '</article>';</script><style>p {}</style><!-- <p>Note</p> -->",
        "<form><p>Write to us<input><select><option>A</select></form><button>Send</button>",
        '<div class="ad">Buy</div><p id="cookieNotice">Accept<div role="banner">Site</div>',
        '<section class="user-comments"><article><p>A long and heated remark</article></section>',
        '<p hidden>Secret</p><span style="display: none">Un<span>seen</span> words</span>',
        "<main hidden><p>Another view</p></main><template><main>Placeholder</main></template>",
        '<form id="comment-form"><article>Preview of your remark</article></form>',
        f"<ul>{NAV_LINKS_HTML}</ul>",
        "<svg><title>Logo</title></svg><![if old]><![unknown]>",
    ],
)
def test_removes_boilerplate_inside_and_around_article(furniture):
    page = f"{furniture}<article><p>One</p>{furniture}<p>Two</p></article>{furniture}"
    assert extract_best_blocks(page) == ["One", "Two"]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;amp; &lt;d&gt;&#233;&nbsp;e </p>",
            ["a bc &amp; <d>é e"],
        ),
        (
            "<p><b>open<br><p>next<div>loose</div>tail",
            ["open", "next", "loose", "tail"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            [*"abcdef"],
        ),
        (
            '<p>See <a href="/x">this</a>.<p><a href="/y">That</a>',
            ["See this.", "That"],
        ),
        (
            '<body class="menu-open"><div class="has-sidebar tag-social">Kept</div>',
            ["Kept"],
        ),
        (
            '<article class="comments-open"><pre>x <i class="comment"># y</i></pre>',
            ["x # y"],
        ),
        ('<div class="nav-layout">Menu<main><p>Kept</main></div>', ["Kept"]),
        (
            "<form>Search<article><p>Kept<form>Vote</form></article>Send</form>",
            ["Kept"],
        ),
        (
            "<div><h1>Hi</h1><div><p>A much longer body</div></div>",
            ["Hi", "A much longer body"],
        ),
        ("<title>Tab</title></div></p>Same<p>Same", ["Same", "Same"]),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep nesting"),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="overlong reference"),
    ],
)
def test_extracts_text_blocks(page, blocks):
    assert extract_best_blocks(page) == blocks


def test_host_consensus_overrides_best_container_of_page(spark):
    def make_page(page_id: int, story: str, teaser: str) -> str:
        return f'<div class="story-{page_id}"><p>{story}</div><div class="more"><p>{teaser}</div>'

    stories = {n: make_random_text(n, 80) for n in range(12)} | {12: "Short.", 13: ""}
    teasers = {12: make_random_text(50, 200), 13: "Read on"}
    rows = [
        (
            n,
            f"https://{'WWW.' * (n % 2)}a.example/{n}",
            make_page(n, story, teasers.get(n, "Read on")),
        )
        for n, story in stories.items()
    ]
    rows.append((20, "https://a.example/about", "<article>Another layout</article>"))
    rows.append((21, "https://b.example/", make_page(21, "Short.", teasers[12])))
    result_df = extract_main_text(
        create_literal_df(spark, rows, SCHEMAS["pages"])
    ).drop("url")
    expected = [(n, story, True) for n, story in stories.items()]
    assert_same_rows(
        result_df, [*expected, (20, "Another layout", False), (21, teasers[12], False)]
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [make_random_text(n, 8) for n in range(20_000)]
    rows = [
        (1, None, "<p>No address", "No address"),
        (2, "not a url", "just text", "just text"),
        (3, "https://a.example/", None, ""),
        (4, "https://a.example/", "", ""),
        (5, "https://a.example/", "<nav>Only a menu", ""),
        (
            6,
            "https://a.example/",
            "<main><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    pages_df = add_noise_rows_and_columns(
        create_literal_df(spark, [row[:3] for row in rows], SCHEMAS["pages"]), "html"
    )
    assert_same_rows(
        extract_main_text(pages_df), [(n, url, text, False) for n, url, _, text in rows]
    )


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = []
    for page in sample.rows("pages"):
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        queries.html_extraction(spark, sample.path).drop("by_consensus"), expected
    )
