"""Tests for elements that look like boilerplate but wrap the article. All pages and texts are synthetic."""

from pointshoal.llm.html_text import extract_main_text
from tests.support import make_df

TITLE = "Flood hits the valley"
PARAGRAPHS = [
    "The river rose through the night and by morning the lower fields were under a metre of brown water, farmers said.",
    "Officials opened two schools as shelters and asked residents to stay off the roads until all bridges are safe.",
    "It was over by noon.",
]
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
STORY = f"<h2>{TITLE}</h2>{BODY_HTML}"
HEADLINED = f"<h1>{TITLE}</h1>{BODY_HTML}"
UNRELATED_HTML = "<p>" + "These words belong to no article at all. " * 4 + "</p>"
MENU_HTML = (
    '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/sport">Sport</a>'
)


def extract_texts_by_html(spark, pages):
    return dict(extract_main_text(make_df(spark, zip(pages), "html string")).collect())


def test_extracts_article_inside_wrapper(spark):
    pages = [
        f'<form id="aspnetForm"><div class="menu">{MENU_HTML}</div><div class="story">{STORY}</div></form>',
        f'<form><header><h1><a href="/">Valley News</a></h1></header><article>{HEADLINED}</article></form>',
        f'<article class="post comments-enabled">{STORY}<div id="comments">{UNRELATED_HTML * 9}</div></article>',
        f'<div class="section-comment">{HEADLINED}<h3>2 comments</h3>{UNRELATED_HTML * 2}</div>',
        f"<nav>{MENU_HTML}<main>{HEADLINED}</main>",
        f'<div class="container sidebar-right"><div>{STORY}</div><div class="sidebar">{UNRELATED_HTML}</div></div>',
        f'<form><div class="page menu-left"><article>{STORY}</article><aside>{UNRELATED_HTML}</aside></div></form>',
        f'<article class="sponsored-post">{STORY}</article><div class="cookie-notice">{UNRELATED_HTML}</div>',
        f'<article>{HEADLINED}<div class="sponsored-content">{UNRELATED_HTML}</div></article>',
        f'<div class="sidebar left"><h3>About</h3>{UNRELATED_HTML}<nav>{MENU_HTML}</nav></div><article>{STORY}</article>',
    ]
    assert extract_texts_by_html(spark, pages) == dict.fromkeys(
        pages, "\n\n".join([TITLE, *PARAGRAPHS])
    )


def test_boilerplate_only_pages_return_empty_text(spark):
    pages = [
        f"<nav>{MENU_HTML}</nav><form><h2>Stay in touch</h2>{UNRELATED_HTML}<input></form>",
        f"<aside><article>{STORY}</article></aside><main></main>",
        f'<div role="dialog"><h2>Your choices</h2>{UNRELATED_HTML}<nav>{MENU_HTML}</nav></div>',
        f'<article class="comment"><h4>A reader</h4>{UNRELATED_HTML}</article>',
        f'<div class="comments-area"><h2>3 comments</h2>{UNRELATED_HTML}<form>Reply</form></div>',
    ]
    assert extract_texts_by_html(spark, pages) == dict.fromkeys(pages, "")
