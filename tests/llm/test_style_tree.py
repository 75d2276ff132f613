import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm.html_outline import FURNITURE, Outline
from forgepulse.llm.style_tree import (
    MIN_IMPORTANCE,
    extract_main_text,
    build_style_tree,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import TextGenerator, pages

# Synthetic site without semantic markup: boilerplate is only detectable by comparing pages.
NON_SEMANTIC_HTML_TEMPLATE = """<body><div>The Daily Example, since 1901</div>
<div><div><a href=/1>{teaser}</a></div>
<div><h1>{title}</h1><h2>Summary</h2><p>{body}<div class=x>Tell all your friends</div></div></div>
<div>All rights are reserved by the owners of this very fine site, page {number}</div>"""

# Synthetic page whose boilerplate is fully identified by its tags and attributes.
SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div id="cookieNotice">We use cookies</div><div>Unmarked, but outside</div>
<main><article><header><h1>Head&shy;line</h1></header><p>One <b>two<br>three<p>Four
<div class="ad-slot">Buy</div><form><label>Mail</label></form><p hidden>Hidden</p>
<ul><li>Five<li><a href=/6>Six</a></ul></article>
<section id="comments"><article><p>First!</p></article></section></main>
<aside>More</aside><footer>&copy; Site</footer>"""


def extract_non_boilerplate_text(markup):
    outline = Outline(markup)
    roles = outline.roles()
    return "\n".join(
        block.text for block in outline.blocks if roles[block.branch] != FURNITURE
    )


def generate_site_pages(host, count, first_id=0):
    """Yield (page_id, url, html, expected_text) rows for one host."""
    generator = TextGenerator(host)
    for page_id in range(first_id, first_id + count):
        title = generator.text(5)
        body = generator.text(40)
        markup = NON_SEMANTIC_HTML_TEMPLATE.format(
            teaser=generator.text(6), title=title, body=body, number=page_id
        )
        yield page_id, f"https://{host}/{page_id}?x=1", markup, f"{title}\nSummary\n{body}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (SEMANTIC_HTML, "Head\xadline\nOne two\nthree\nFour\nFive\nSix"),
        ("<p>a &amp;lt; b&nbsp;\n\t&#233;&euro; <i>c</i>d </p>", "a &lt; b é€ cd"),
        ('<script>var t="</p>";</script>1 < 2<!-- <p>x --><img alt="a>b">!', "1 < 2!"),
        (
            "<form><div class=with-sidebar><nav>x</nav><h1>Wrapped</h1></div></form>",
            "Wrapped",
        ),
        ("<nav>x</nav><div class=ad>x</div><article></article><footer>x", ""),
        ("<P>one<SCRIPT>never closed<p>two", "one"),
        ("</div></p><table><tr><td>a<td>b<tr><td>c</table>d<p", "a\nb\nc\nd"),
        ("<p>a <span class=sponsored>x</span><svg/><button>x</button>b", "a b"),
        (
            "<div class=a><h1>A</h1><p>tale</div><div class=b>x</div><div class=a>on",
            "A\ntale\non",
        ),
        (
            "<div class=a><h1>A long headline</h1></div><div class=b>on",
            "A long headline\non",
        ),
        (
            "x<article class=tag-social><h1>A</h1><h2 id=related>B</h2></article>",
            "A\nB",
        ),
        ("<template><p>x</template><pre>a <span class=comment># b</span>", "a # b"),
        ("&#0065;&#" + "9" * 5_000 + ";", "A\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_using_markup_only(markup, text):
    assert extract_non_boilerplate_text(markup) == text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*re.split("(?=<)|(?<=>)", SEMANTIC_HTML), *"<>/=&'\" "]),
        max_size=40,
    )
)
def test_malformed_html_yields_normalized_blocks(fragments):
    outline = Outline("".join(fragments))
    assert len(outline.roles()) == len(outline.branches)
    for block in outline.blocks:
        assert (
            block.text == " ".join(block.text.split()) and 0 <= block.linked_share <= 1
        )


def test_importance_reflects_variation_across_pages(spark):
    tree_df = build_style_tree(
        pages(spark, [row[:3] for row in generate_site_pages("a.test", 9)])
    )
    text_nodes = collect_rows(
        tree_df.filter("importance IS NOT NULL"), "label", "pages", "importance"
    )
    assert len(text_nodes) == 5 and {count for _, count, _ in text_nodes} == {9}
    assert [
        label for label, _, importance in text_nodes if importance >= MIN_IMPORTANCE
    ] == ["div[2]"]


def test_removes_template_boilerplate_per_host(spark):
    rows = [*generate_site_pages("a.test", 30), *generate_site_pages("b.test", 6, 100)]
    _, url, markup, text = rows[0]
    rows += [rows[0], *[(1_000 + n, url.upper(), markup, text) for n in range(200)]]

    long_text = TextGenerator(1).text(200_000)
    tagline = "The Daily Example, since 1901"
    rows += [
        (
            None,
            "http://alone.test",
            f"<div>{tagline}</div><p>{long_text}",
            f"{tagline}\n{long_text}",
        ),
        (-1, None, "<nav>x</nav>no address", "no address"),
        (-2, "not a url", None, ""),
        (-2, "http://a.test/empty", "", ""),
        *[
            (-n, "http://same.test", f"<nav>{n}</nav><div>Copied", "Copied")
            for n in (3, 4, 5)
        ],
    ]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_rows_equal(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_removes_rotating_ads_using_entropy_only(spark):
    generator = TextGenerator(1)
    ads, articles = ([generator.text(12) for _ in range(count)] for count in (9, 60))
    rows = [
        (
            n,
            "http://a.test",
            f"<div>{generator.choice(ads)}</div><aside>{article}</aside>",
        )
        for n, article in enumerate(articles)
    ]
    result_df = extract_main_text(pages(spark, rows), use_roles=False)
    assert_rows_equal(result_df.select("page_id", "text"), list(enumerate(articles)))


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
