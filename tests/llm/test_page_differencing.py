"""Test main text extraction on synthetic pages and LCS against a dynamic programming reference."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.html_lines import extract_page_lines
from blotter.llm.page_differencing import longest_common_subsequence, extract_main_text
from blotter.llm.tables import read_corpus_table
from blotter.session import temporary_settings
from blotter.sources.tables import create_literal_df
from tests.llm.support import make_sentence, with_conflicting_columns
from tests.support import largest_task_share, collect_sorted


def pages(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def make_plain_page(*paragraphs, site="Ferry News"):
    """Build an HTML page with no semantic markup to distinguish content from boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>{site}</div><div><p>Boats and more</p>{body}<p>Write to us</p></div>"


@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_subsequence_is_common_and_longest(left, right):
    lengths = [0] * (len(right) + 1)
    for a in left:
        prev_lengths, lengths = lengths, [0]
        for j, b in enumerate(right):
            lengths.append(
                prev_lengths[j] + 1 if a == b else max(prev_lengths[j + 1], lengths[j])
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(set(indices)) == lengths[-1] and all(
        left[i] in right_iter for i in indices
    )


@pytest.mark.parametrize(
    "markup, lines",
    [
        ("<p>a &amp;\n <b>b</b>c&#33;&nbsp;<br>d<p>e", ["a & bc!", "d", "e"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<p class="cookie-notice">c<p>a<div id="userComments"><article>r</article></div>',
            ["a"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Boats</a></div><p>a <a href="/">b</a>',
            ["a b"],
        ),
        (
            '<p hidden>h</p><p style="display: none">h</p><p>a<span class=ad>buy</span>.',
            ["a."],
        ),
        (
            '<div class="has-sidebar"><article><header><h1>t</h1></header>a</article>',
            ["t", "a"],
        ),
        ('<div id="main"><div class="main-header"><h1>Site</h1></div><p>a', ["a"]),
        ("<form><p>f</p><article>a</article></form>", ["a"]),
        ("<![what[ x ]]></b></div>a < b", ["a < b"]),
        ('<p>a <a href="cut', ["a"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
        pytest.param(f"a &#{'9' * 5_000}; &amp", ["a \ufffd &"], id="absurd character"),
    ],
)
def test_extracts_page_lines(markup, lines):
    assert [line.text for line in extract_page_lines(markup)] == lines


def test_removes_lines_shared_with_nearest_url_neighbour(spark):
    result_df = extract_main_text(
        pages(
            spark,
            [
                (1, "http://a.example/news/2", make_plain_page("One.", "Two.")),
                (
                    2,
                    "https://A.example/news/3#top",
                    make_plain_page("Three.", "Ferry News"),
                ),
                (3, "http://a.example/shop/1", make_plain_page("Four.", site="Shop")),
                (4, "http://a.example/shop/1", make_plain_page("Five.", site="Shop")),
                (5, "http://b.example/news/2", make_plain_page("Alone.")),
            ],
        )
    )
    assert collect_sorted(result_df, "page_id", "text", "neighbour_id") == [
        (1, "One.\nTwo.", 2),
        (2, "Three.\nFerry News", 1),
        (3, "Four.", 4),
        (4, "Five.", 3),
        (5, "Ferry News\nBoats and more\nAlone.\nWrite to us", None),
    ]


def test_neighbour_selection_skips_duplicate_pages(spark):
    rows = [
        (i, f"http://a.example/{i}", make_plain_page(make_sentence(i // 2)))
        for i in range(1, 5)
    ]
    actual = collect_sorted(
        extract_main_text(pages(spark, rows)), "page_id", "text", "neighbour_id"
    )
    assert actual == [
        (1, make_sentence(0), 2),
        (2, make_sentence(1), 1),
        (3, make_sentence(1), 4),
        (4, make_sentence(2), 3),
    ]


@pytest.mark.parametrize(
    "start, end", [("article", "article"), ('div class="post"', "div")]
)
def test_article_markup_keeps_shared_paragraphs_but_drops_other_shared_lines(
    spark, start, end
):
    def make_page(i):
        shared = "<p>As ever.</p><div>Like</div><div><p>Tell a friend.</p></div>"
        return f"<div>Deal {i}</div><{start}><p>{make_sentence(i)}{shared}</{end}>"

    rows = [(i, f"http://a.example/{i}", make_page(i)) for i in range(2)]
    actual = collect_sorted(extract_main_text(pages(spark, rows)), "page_id", "text")
    assert actual == [(i, f"{make_sentence(i)}\nAs ever.") for i in range(2)]


def test_large_host_avoids_skew_and_result_is_independent_of_partitioning(spark):
    rows = [
        (i, f"http://a.example/{i % 3 and i}", make_plain_page(make_sentence(i, 5)))
        for i in range(900)
    ]
    result_df = extract_main_text(pages(spark, rows))
    assert largest_task_share(result_df) < 0.25
    assert collect_sorted(result_df, "page_id", "text") == [
        (i, make_sentence(i, 5)) for i in range(900)
    ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_sorted(extract_main_text(pages(spark, rows))) == collect_sorted(
            result_df
        )


def test_edge_case_rows(spark):
    paragraphs = [make_sentence(i, 3) for i in range(20_000)]
    result_df = extract_main_text(
        pages(
            spark,
            [
                (None, None, "<p>No id."),
                (1, None, None),
                (2, "not a url", ""),
                *[(3, "http://a.example/", make_plain_page("Twice."))] * 2,
                (4, "http://a.example/long", make_plain_page(*paragraphs)),
                (5, "http://b.example/", "<div>" * 20_000 + "Deep."),
            ],
        )
    )
    assert collect_sorted(result_df, "page_id", "text") == [
        (None, "No id."),
        (1, ""),
        (2, ""),
        *[(3, "Twice.")] * 2,
        (4, "\n".join(paragraphs)),
        (5, "Deep."),
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    def extract_article(markup):
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(block) for block in blocks if block)

    sample_pages = collect_sorted(read_corpus_table(spark, data_dir, "pages"))
    assert collect_sorted(
        queries.page_main_text(spark, data_dir), "page_id", "url", "text", "n_chars"
    ) == [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in sample_pages
    ]
