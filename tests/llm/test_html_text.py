"""Tests for HTML main-text extraction. The pages defined here are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal.llm import queries
from pointshoal.llm.decision_tree import SplitNode, fit_tree
from pointshoal.llm.html_blocks import text_blocks
from pointshoal.llm.html_text import extract_main_text
from tests.llm.corpora import prose
from tests.support import assert_rows, make_df, read_table_rows

BODY_BLOCKS = ["A headline", prose(1, 60), "Short.", prose(2, 35)]
ARTICLE_HTML = f"<h1>{BODY_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BODY_BLOCKS[1:]
)
UNRELATED_TEXT = prose(3, 45)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{UNRELATED_TEXT}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<footer>Tags</footer>"
    f"</article><section id=comments><article><p>{UNRELATED_TEXT}</article></section></main><aside>{UNRELATED_TEXT}</aside>",
    "classes": f"<div class=cookieNotice>{UNRELATED_TEXT}</div><div class='page has-sidebar'><div class=post-body>{ARTICLE_HTML}"
    f"<div class=ad-slot>{UNRELATED_TEXT}</div></div><div id=sidebar><div class=content>{UNRELATED_TEXT}</div></div></div>",
    "no marks": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>Copyright by somebody</div>",
    "prose beside the article": f"<div>{UNRELATED_TEXT}</div><article>{ARTICLE_HTML}<form><label>{UNRELATED_TEXT}</form></article><p>{UNRELATED_TEXT}",
    "wrapping form": f"<form><nav>{MENU_HTML}</nav><div class=content>{ARTICLE_HTML}</div><footer>{UNRELATED_TEXT}</footer></form>",
    "wrapper named like furniture": f"<div class=sidebar-layout><article>{ARTICLE_HTML}</article><aside>{UNRELATED_TEXT}</aside></div>",
    "unread": f"<title>T</title><script>a='</p>'</script><article><!-- <p>x -->{ARTICLE_HTML}<p hidden>{UNRELATED_TEXT}</p>"
    f"<style>p{{}}</style><noscript>{UNRELATED_TEXT}</noscript><div style='display: none'>x</div></article>",
    "headline above the body": f"<p>Welcome</p>{MENU_HTML}{ARTICLE_HTML.replace('</h1>', '</h1><div id=content>')}</div>{UNRELATED_TEXT}",
    "site name above the article": f"<header><h1>The name of the site</h1></header><article>{ARTICLE_HTML}</article>",
    "links at the end": f"<article>{ARTICLE_HTML}{MENU_HTML}</article>",
    "comments known only by their heading": f"{MENU_HTML}<div>{ARTICLE_HTML}<h3><b>2</b> Comments</h3><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>",
    "comments inside the article": f"<article>{ARTICLE_HTML}<div><h2>Leave a reply</h2><div>{UNRELATED_TEXT}</div></div></article>",
    "anchor named like furniture": f"<article>{ARTICLE_HTML.replace('<h1>', '<h1 id=social-media>')}</article>",
    "article open for comments": f"{MENU_HTML}<div class='post comments-open'>{ARTICLE_HTML}</div><div id=comments>{UNRELATED_TEXT}</div>",
    "invisible": f"<article>{ARTICLE_HTML}<p style='Visibility: hidden'>{UNRELATED_TEXT}</p></article>",
    "wrapper of content and sidebar": f"<div class=content-sidebar-wrap><div class=content>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{UNRELATED_TEXT}</div></div>",
    "widget around a post": f"<div class='widget Blog'><div class=post>{ARTICLE_HTML}</div></div><div class=widget>{UNRELATED_TEXT}",
    "widget that is the post": f"{MENU_HTML}<div class='widget Blog'>{ARTICLE_HTML}</div><div class='widget Text'>{UNRELATED_TEXT}</div>",
    "article about cookies": f"<article id=chocolate-chip-cookies>{ARTICLE_HTML.replace('h1', 'h2')}</article>{MENU_HTML}",
    "article named like an advert": f"{MENU_HTML}<div class=sponsored>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "page builder": f"<main>{ARTICLE_HTML.replace('<p>', '<div class=elementor-widget-container>').replace('/p', '/div')}",
    "section named like furniture": f"<article>{ARTICLE_HTML.replace('<p>Short', '<section id=related-work><p>Short')}",
    "links named like that section": f"<article>{ARTICLE_HTML}<section id=related-work><h2>More</h2>{MENU_HTML}</section>",
    "plain comments heading": f"<article>{ARTICLE_HTML}<h3>Comments</h3><p>{UNRELATED_TEXT}<h4>Somebody</h4><p>{UNRELATED_TEXT}</article>",
    "comments in German": f"<article>{ARTICLE_HTML}<h3>2 Kommentare</h3><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</article>",
    "advert in an inline element": f"<article>{ARTICLE_HTML}<ins class=adsbygoogle>{UNRELATED_TEXT}</ins></article>",
}


def extract_texts(spark, pages):
    pages_df = make_df(spark, enumerate(pages), "id int, html string")
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def test_extracts_articles_from_stored_pages(spark, stored_dir):
    expected = []
    for page in read_table_rows(stored_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_extraction(spark, stored_dir), expected)


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    rows = queries.html_extraction(spark, odd_corpus).collect()
    texts = {row.page_id: row.text for row in rows}
    assert (
        len(rows) == len(read_table_rows(odd_corpus, "pages"))
        and queries.html_extraction(spark, empty_corpus).isEmpty()
    )
    assert (texts[0], texts[31], texts[32]) == ("Title\n\nCafé & more", "", "")
    assert texts[33] == "\n\n".join([prose(0, 50)] * 2_000)


def test_generalizes_to_unseen_layouts(spark):
    assert dict(zip(LAYOUTS, extract_texts(spark, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, "\n\n".join(BODY_BLOCKS)
    )


def test_preserves_inline_text_with_boilerplate_classes_and_sections_after_comments(
    spark,
):
    cases = {
        "Take <span class=glossary-popup>no more than</span> two tablets.": "Take no more than two tablets.",
        "It cited <a class=related href=/>Smith v. Jones</a> in its ruling.": "It cited Smith v. Jones in its ruling.",
        "<pre><span class=comment># a remark in code</span></pre>": "# a remark in code",
        f"<h2>Comments</h2><p>{UNRELATED_TEXT}<h2>Next part</h2>": "Next part",
    }
    pages = [
        f"<article>{ARTICLE_HTML}<p>{fragment}<p>{UNRELATED_TEXT}</article>"
        for fragment in cases
    ]
    assert extract_texts(spark, pages) == [
        "\n\n".join([*BODY_BLOCKS, text, UNRELATED_TEXT]) for text in cases.values()
    ]


def test_keeps_article_text_and_drops_boilerplate_at_any_length(spark):
    rng, pages, expected = random.Random(0), [], []
    for _ in range(300):
        a, b, c, d, e = (
            prose(rng.random(), rng.choice([1, 2, 3, 5, 9, 20, 50, 300]))
            for _ in range(5)
        )
        pages.append(
            f"<div>{a}</div><nav>{MENU_HTML}</nav><article><p>{b}<aside>{c}</aside><p>{d}</article>{MENU_HTML}<p>{e}"
        )
        expected.append(
            f"{b}\n\n{d}"
            if len(f"{b} {d}".split()) * 3 > len(f"{a} {e}".split())
            else None
        )
    assert all(
        text == expected_text
        for text, expected_text in zip(extract_texts(spark, pages), expected)
        if expected_text
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t b&nbsp;c </p>", ["a b c"]),
        ("in<b>li</b>ne &lt;b&gt; &amp;amp; &#233;", ["inline <b> &amp; é"]),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        ("<p><b>open<p>next</div>last", ["open", "next", "last"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER}A"]),
        ("kept <![odd]>text<a href='cut off", ["kept text"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=[
        "spaces",
        "inline",
        "breaks",
        "unclosed",
        "long references",
        "cut off",
        "deep",
    ],
)
def test_splits_markup_into_text_blocks(markup, blocks):
    assert [block[0] for block in text_blocks(markup)] == blocks


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & # ; = ' a p h1 main form br class href ad x 1".split()
            + [" "]
        )
    )
)
def test_malformed_markup_never_raises(parts):
    assert all(
        text and 0 <= link_density <= 1
        for text, _, link_density, *_ in text_blocks("".join(parts))
    )


def test_decision_tree_learns_labeling_rule():
    a, b = np.mgrid[:6, :6].reshape(2, -1)
    assert fit_tree({"a": a, "b": b}, (a > 3) & (b < 4), 5, 1) == SplitNode(
        "a", 3.5, False, SplitNode("b", 3.5, True, False)
    )
    assert fit_tree({"a": a[:0]}, a[:0] > 0, 5, 1) is False
