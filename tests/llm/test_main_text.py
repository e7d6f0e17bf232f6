import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import row_multiset, create_df, long_text, random_text
from tidemark.llm.main_text import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"
ONE = random_text(1, 60)
TWO = random_text(2, 40)
OTHER = random_text(3, 300)
LINKS_HTML = "".join(f"<li><a href='/{n}'>Link {n}</a>" for n in range(12))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{ONE}\n{TWO}\nEnd."


@pytest.mark.parametrize(
    "html",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><a href=x>Imprint</a> 2026</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Hosted by <a href=x>us</a></table>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside><p>{OTHER}</aside>",
        f"<div>{ARTICLE_HTML}</div><div id='readerComments'><p>{OTHER}</p><p>{OTHER}</p></div>",
        f"<div class=cookie-bar>{OTHER}</div><article>{ARTICLE_HTML}<div class=ad>Buy</div></article>",
        f"<p>{TWO}</p><article><header><h1>Title</h1></header><div>{ARTICLE_HTML[14:]}</div></article>",
        f"<form><div class='has-sidebar'><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>",
        f"<article>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul><form><p>Your name</p></form><p hidden>No</p></article>",
        f"<title>No</title><style>p{{}}</style><script>a='</p>'</script><!-- no -->{ARTICLE_HTML}",
        f"<div><p>{TWO}</div><div><h1>Title</h1><div>{ARTICLE_HTML[14:]}</div></div><div>{TWO}</div>",
        f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div>",
        f"<div class=c1>{ARTICLE_HTML}</div><div class=c2><p>{TWO}</p><p>Ann</p></div><ul>{LINKS_HTML}</ul>",
        f"<div><h1>Title</h1><ol><li>{ONE}<li>{TWO}</ol><p>End.</div><ul>{LINKS_HTML}</ul>",
    ],
    ids="divs table tags comments ads title wrapper inner bare notices headed unlike list".split(),
)
def test_extracts_article_and_removes_boilerplate(html):
    assert main_text(html) == ARTICLE_TEXT


def test_prefers_short_article_over_unlabelled_boilerplate():
    html = f"<ul>{LINKS_HTML}</ul><div>{TWO}</div><div><h1>Title</h1><p>{ONE}</div><div>{TWO}</div>"
    assert main_text(html) == f"Title\n{ONE}"


def test_keeps_second_block_above_density_threshold():
    html = f"<div><p>{ONE}<p>{ONE}</div><div><ul>{LINKS_HTML}</ul>More</div><div><p>{TWO}<p>{TWO}</div>"
    assert main_text(html) == f"{ONE}\n{ONE}\n{TWO}\n{TWO}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n <b>b</b>c&amp;&eacute;&#x1F642;&nbsp;d </p>", "a bc&é🙂 d"),
        ("<article><h1>T</h1><p><b>a<br><p>b</article><footer>c", "T\na\nb"),
        ("<div>a<br>b<br> <br>c<p>d</p>e</div>", "a b\nc\nd\ne"),
        ("<p>see <a href=x>this</a> and more</p>", "see this and more"),
        ("plain text", "plain text"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
    ],
)
def test_handles_html_entities_whitespace_and_malformed_markup(html, text):
    assert main_text(html) == text


def test_handles_deeply_nested_html():
    assert main_text("<div>" * 20_000 + ONE + "</span>" * 20_000) == ONE


@settings(derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- &# p li td a nav svg x / = ' ;".split() + [" "]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_composite_density_matches_published_formula():
    node_stats = SubtreeStats(100, 4, 20, 2)
    body_stats = SubtreeStats(1_000, 50, 300, 20)
    log_base = math.log(100 / 80 * 20 + 300 / 1_000 * 100 + math.e)
    assert composite_density(node_stats, body_stats) == pytest.approx(
        25 * math.log(5 * 2, log_base)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, "u", long_text()),
    ]
    expected_texts = ["", "", ARTICLE_TEXT, ARTICLE_TEXT, long_text()]
    assert row_multiset(
        extract_main_text(create_df(spark, rows, PAGES_SCHEMA))
    ) == Counter(
        (*row[:2], text, len(text))
        for row, text in zip(rows, expected_texts, strict=True)
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0
