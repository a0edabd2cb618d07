"""HTML text extraction tests. All pages are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starclean.llm.dom import parse
from starclean.llm.extraction import extract_main_text
from starclean.llm.wrapper import Alignment, Slot, extract_articles
from tests.compare import in_order, collect_sorted_rows
from tests.llm.odd import assert_extra_columns_preserved, with_conflicting_columns

SEMANTIC_LAYOUT = """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><a href=/>{noise}</a></nav><div class="cookie-notice">{noise}</div>
<div class="with-sidebar"><main><article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div>
<script>var p = "</p>";</script><form><label>{noise}</label></form><footer>{noise}</footer></article>
<section id="comments"><article><p>{noise}</p></article></section></main><aside>{noise}</aside></div></body></html>"""

# This layout has no semantic markup, and its boilerplate is longer than the article.
DIV_LAYOUT = f"""<div><a href=/>{{noise}}</a></div><div><p>{"Words about our site. " * 60}</p></div>
<div><h1>{{title}}</h1><div>{{body}}<div>Tell a friend</div></div></div><div>Buy {{title}}</div>"""

TABLE_LAYOUT = f"<table><tr><td>{'Our motto. ' * 99}<td><h1 class=t>{{title}}</h1>{{body}}<td>Buy {{title}}</table>"

FORM_LAYOUT = """<form><div id=siteHeader>{noise}</div><div class=has-sidebar>
<div class=post-header><h1>{title}</h1></div>
<div>{body}<ul class=more><li><a href=/>Next</a></ul></div><div class=sidebar>{noise}</div></div></form>"""


def parse_and_extract_articles(*pages):
    return extract_articles([parse(page) for page in pages])


def generate_site_pages(layout, prose, n_pages, paragraph_template="<p>{}</p>"):
    """Yield (html, expected text) pairs for pages that share a layout."""
    for i in range(n_pages):
        title, *lines = (f"{prose(12)} {i}" for _ in range(3 + i % 4))
        body = "".join(map(paragraph_template.format, lines))
        yield layout.format(title=title, body=body, noise=prose(200)), "\n".join(
            [title, *lines]
        )


@pytest.mark.parametrize(
    ("layout", "count", "paragraph"),
    [
        (SEMANTIC_LAYOUT, 1, "<p>{}"),
        (SEMANTIC_LAYOUT, 9, "<section><p>{}</p></section>"),
        (DIV_LAYOUT, 2, "<p>{}</p>"),
        (DIV_LAYOUT, 9, "<p>{}</p><p>Advertisement</p>"),
        (TABLE_LAYOUT, 5, "<div class=x>{}</div>"),
        (TABLE_LAYOUT, 5, "<div>{}</div>"),
        (FORM_LAYOUT, 1, "{}<br>"),
    ],
    ids=[
        "alone",
        "sections",
        "two pages",
        "constant lines",
        "table",
        "bare divisions",
        "in a form",
    ],
)
def test_extracts_articles_from_each_layout(prose, layout, count, paragraph):
    pages, expected = zip(*generate_site_pages(layout, prose, count, paragraph))
    assert tuple(parse_and_extract_articles(*pages)) == expected


def test_tree_alignment_skips_optional_nodes():
    template = Slot(("body", ()))
    first = parse("<div><table></table></div>")
    second = parse("<div>new</div><div><table></table></div><div>new</div>")
    assert (
        Alignment(first, template).slots[first.children[0]]
        is Alignment(second, template).slots[second.children[1]]
    )
    assert len(template.children) == 3


def test_duplicate_articles_and_shared_lines_are_not_treated_as_boilerplate():
    page = "<nav>{}</nav><article><h1>Same title</h1><p>The same long first paragraph</p><p>{}</p></article>"
    for endings in ("aaaaaaaa", "ab", "abcdefgh"):
        expected = [
            f"Same title\nThe same long first paragraph\n{ending}" for ending in endings
        ]
        assert (
            parse_and_extract_articles(
                *(page.format(*pair) for pair in enumerate(endings))
            )
            == expected
        )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&#x1F31F;&nbsp;<i>d<br>e<p>f",
            "a bc &lt; é🌟 d\ne\nf",
        ),
        (
            "<p>a<!-- b --><script>c</script><span hidden>d</span>e</p></div></p><ul><li>1<li>2",
            "ae\n1\n2",
        ),
        ("no markup, 1 < 2 &am", "no markup, 1 < 2 &am"),
        ("<p>cut off <a href='/some", "cut off"),
        ("<![odd]><p>a", "a"),
        ("<nav>only a menu</nav>", ""),
        (
            "<nav>never closed<main><h1>a</h1><p>b<div>the long body of it</div>",
            "a\nb\nthe long body of it",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<article>" + "<div><div>wide</div></div>" * 5_000,
            "\n".join(["wide"] * 5_000),
        ),
    ],
    ids=range(9),
)
def test_handles_malformed_and_pathological_html(page, text):
    assert parse_and_extract_articles(page, page) == [text, text]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <a> <nav> <![ <!-- <td> <h1> &# & < > x".split()
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert (
        len(parse_and_extract_articles("".join(fragments), "".join(fragments[::-1])))
        == 2
    )


def test_splits_hosts_into_cohorts_and_preserves_edge_case_rows(frame, prose):
    large_host_rows = [
        (id, f"https://A.example:80/{id}", *page)
        for id, page in enumerate(generate_site_pages(DIV_LAYOUT, prose, 90))
    ]
    rows = [
        *large_host_rows,
        large_host_rows[0],
        (100, None, *next(generate_site_pages(SEMANTIC_LAYOUT, prose, 1))),
        (None, "", None, ""),
        (101, "::", "", ""),
    ]
    pages_df = frame(
        [row[:3] for row in rows], page_id="bigint", url="string", html="string"
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df).selectExpr("*", "1 AS text"),
        cohort_bytes=150_000,
    )
    assert collect_sorted_rows(result_df, "page_id", "url", "text") == in_order(
        (id, url, text) for id, url, _, text in rows
    )
    assert_extra_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
