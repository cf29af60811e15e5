from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadprism.llm import queries
from loadprism.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from loadprism.llm.page_tree import Node
from tests.builders import make_table, sorted_rows
from tests.llm.corpora import make_prose, with_conflicting_columns

PARAGRAPHS = [" ".join(make_prose(seed, 70).split()) for seed in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
BOILERPLATE = f"<p>{make_prose(9, 200)}</p>"


def test_composite_density_matches_manual_calculation():
    node = Node("div", None, chars=200, link_chars=20, tags=4, links=2)
    assert composite_density(node, 0.25) == pytest.approx(
        50 * math.log(20) / math.log(math.log(200 / 9 + 50 + math.e))
    )


def test_extracts_article_by_density_without_semantic_tags():
    sidebar = f"<div><div><i>Weather</i> <b>12</b></div>{LINKS}</div>"
    footer = '<div><span>Made by us</span> <a href="/terms">Terms of use</a></div>'
    page = (
        f"<body><div>{LINKS}</div><div><div>{BODY}</div>{sidebar}</div>{footer}</body>"
    )
    assert main_text(page).split("\n") == PARAGRAPHS


def test_both_parts_of_split_article_pass_density_threshold():
    first, second = (
        f"<div><p>{PARAGRAPHS[i]}</p><p>{PARAGRAPHS[i + 1]}</p></div>" for i in (0, 2)
    )
    assert (
        main_text(f"<div>{first}{LINKS}</div><div>{LINKS}{second}</div>").split("\n")
        == PARAGRAPHS
    )


@pytest.mark.parametrize(
    "page",
    [
        "<header><h1>Us</h1>{links}</header><article><header><h1>Title</h1></header>{body}</article><footer>{chatter}",
        '<div class="cookieNotice">{chatter}</div><main><h1>Title</h1><div>{body}</div><aside>{chatter}</aside></main>',
        '<article><h1>Title</h1>{body}<section id="comments"><article>{chatter}{chatter}</article></section></article>',
        '<div class="with-sidebar"><div><h1>Title</h1><div>{body}</div></div><div class="sidebar"><p>Hi</div></div>',
        "<form><div>{links}</div><div><div><h1>Title</h1></div><div>{body}</div></div></form>",
        '<article><h1>Title</h1><div class="ad">Buy</div>{body}<form>Mail <button>Go</button></form>{links}</article>',
        '<article><div><h1>Title</h1>{body}<div class="comments">'
        + "{chatter}" * 6
        + "</div></div></article>",
        '<div><h1>Title</h1><div><a href="/offer">Buy one now</a></div>{body}</div><div>{chatter}</div>',
        "<article><h2>Title</h2><div>{body}</div></article><div>{chatter}{chatter}</div>",
        "<table><tr><td>{links}<td><h1>Title</h1>{body}<tr><td><a href=/>Home</a> 2024</table>",
        '<div>{links}</div><div class="post"><div class="post-header"><h1>Title</h1></div><div>{body}</div></div>',
        '<div class="header"><h1>Site</h1>{links}</div><div><h2>Title</h2><div>{body}</div></div>',
    ],
)
def test_extracts_title_and_body_from_common_layouts(page):
    assert main_text(page.format(links=LINKS, body=BODY, chatter=BOILERPLATE)).split(
        "\n"
    ) == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "heading",
    ["<b>12</b> Comments", "Leave a\n reply", "Kommentare (3)", "Related stories:"],
)
def test_drops_unmarked_comments_by_heading_even_if_longer_than_article(heading):
    page = f"<div>{LINKS}</div><div>{BODY}</div><div> <div><h3>{heading}</h3></div>{BOILERPLATE * 6}</div>"
    assert main_text(page).split("\n") == PARAGRAPHS


@pytest.mark.parametrize(
    "page",
    [
        "<article><p>Lead</p><section><h2>Comments</h2>{body}</section></article>",
        "<div><h2>Comments</h2>{body}</div>",
        "<p>Welcome</p><div><h4>3 comments</h4><h1>Title</h1>{body}</div>",
        "<div><p>Lead</p><section><h2>Comments in source code</h2>{body}</section></div>",
    ],
)
def test_keeps_main_content_with_comment_like_heading(page):
    assert main_text(page.format(body=BODY)).split("\n")[-4:] == PARAGRAPHS


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x41; &copy;\n\t c<b>d</b> <a href=x>e</a></p>",
            "a &lt; béA © cd e",
        ),
        (
            "<article><p><b>one<br><p>two<br>three</i></div></article>",
            "one\ntwo\nthree",
        ),
        (
            "<article>before<p>inside</p>after<ul><li>x<li>y</ul></article>",
            "before\ninside\nafter\nx\ny",
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --><p>text<p hidden>no</p>',
            "text",
        ),
        (
            '<p>1 < 2 <span style="display: none">no</span><![odd]><img alt="a > b">',
            "1 < 2",
        ),
        ('<p>cut off <a href="htt', "cut off"),
        (
            '<article><h2 id="related-work">a</h2><pre><span class="comment"># b</span></pre></article>',
            "a\n# b",
        ),
        (
            '<article class="tag-social"><h1>a</h1><p>b</article><footer>a much longer footer</footer>',
            "a\nb",
        ),
        pytest.param("<p>a&#" + "9" * 5000 + ";", "a\ufffd", id="overlong number"),
        ("no markup, R&D", "no markup, R&D"),
        (f"<nav>{LINKS}</nav><footer>All rights reserved</footer>", ""),
        pytest.param("<div>" * 30_000 + "deep", "deep", id="deep"),
    ],
)
def test_handles_markup_edge_cases(page, expected):
    assert main_text(page) == expected


TAGS = [
    f"<{slash}{tag}>"
    for tag in "p a b li td tr div nav h1 article script svg br".split()
    for slash in ("", "/")
]


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*TAGS, "<a href>", "<![", "<!--", "<", "&#", "&#x110000;", " ", "text"]
        ),
        max_size=30,
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>a"),
        *[(3, "u", "<p>b")] * 2,
        (4, "u", BODY * 900),
    ]
    expected_texts = ["", "", "a", "b", "b", "\n".join(PARAGRAPHS * 900)]
    result_df = extract_main_text(
        with_conflicting_columns(make_table(spark, schema, rows)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert sorted_rows(result_df) == sorted_rows(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(make_table(spark, schema, [])).isEmpty()


def test_query_returns_exact_article_text_for_each_page(spark, large_data_dir):
    expected = []
    for page in spark.read.parquet(f"{large_data_dir}/pages.parquet").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted_rows(queries.page_texts(spark, large_data_dir)) == sorted_rows(
        expected
    )
