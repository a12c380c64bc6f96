"""Main text of short and long articles in layouts that the model was not trained on."""

from __future__ import annotations

import pytest

from blotter.llm.main_text import default_model, main_text

# All texts are made up for these tests.
FIRST = "The harbour will close for two days, the mayor said, while divers look at the wall."
SECOND = "Boats can use the north pier. It opens at six."
HEADING, P, Q = "<h1>Harbour</h1>", f"<p>{FIRST}</p>", f"<p>{SECOND}</p>"
ADVERT = '<div class="ad">Buy two, pay one!</div>'
FORM = '<form action="/s"><label>Your address</label><button>Send</button></form>'
COMMENTS = ('<section class="comments"><h3>Comments</h3><div class="comment">'
            "<p>I do not believe it, they said so last year.</p></div></section>")
ASIDE = '<aside><h4>Read more</h4><ul><li><a href="/a">Old wall</a></li></ul></aside>'

ARTICLES = {
    "plain": HEADING + P + Q,
    "two adverts": HEADING + P + ADVERT + Q + ADVERT,
    "form": HEADING + P + Q + FORM,
    "comments": HEADING + P + Q + COMMENTS,
    "aside": HEADING + ASIDE + P + Q,
    "everything": HEADING + ADVERT + P + ASIDE + Q + FORM + COMMENTS + ADVERT,
    "long": HEADING + P + ADVERT + (P + Q) * 10 + ADVERT + FORM + COMMENTS,
}
FRAMES = {
    "article": "<article>{}</article>",
    "main": "<main>{}</main>",
    "main and article": "<main><article>{}</article></main>",
    "content": '<div id="content">{}</div>',
    "post": '<div class="post-body">{}</div>',
    "unnamed": "<div>{}</div>",
    "wrappers": '<div class="wrapper"><div class="col-8">{}</div></div>',
    "table": "<table><tr><td>{}</td></tr></table>",
    "none": "{}",
}


@pytest.fixture(scope="module")
def model():
    return default_model()


@pytest.mark.parametrize("frame", FRAMES)
@pytest.mark.parametrize("article", ARTICLES)
def test_only_the_article_is_kept(model, article, frame):
    page = ('<html><body><nav><a href="/">Home</a></nav><header class="top"><a href="/">The Daily</a></header>'
            f"{FRAMES[frame].format(ARTICLES[article])}<footer><p>Imprint</p></footer></body></html>")
    paragraphs = [FIRST, *[FIRST, SECOND] * 10] if article == "long" else [FIRST, SECOND]
    assert main_text(page, model) == "\n\n".join(["Harbour", *paragraphs])


@pytest.mark.parametrize("inner, blocks", [
    (f"{P}<ul><li>roof</li><li>clock</li></ul>{Q}", [FIRST, "roof", "clock", SECOND]),
    (f"{P}<blockquote>{SECOND}</blockquote>", [FIRST, SECOND]),
    (f"{P}<table><tr><th>Depth</th><td>90</td></tr></table>", [FIRST, "Depth", "90"]),
    (f'<figure><img src="a"><figcaption>The harbour today</figcaption></figure>{P}', ["The harbour today", FIRST]),
    (f"{P}<pre>x = 1</pre>{Q}", [FIRST, "x = 1", SECOND]),
    (f'{P}<p><a href="/t">{SECOND}</a></p>', [FIRST, SECOND]),
    (f"<p>5 May</p>{P}", ["5 May", FIRST]),
])
def test_parts_of_an_article_stay(model, inner, blocks):
    page = (f'<html><body><div id="nav"><a href="/">Home</a></div><article>{HEADING}{inner}</article>'
            '<div class="teaser"><h3><a href="/x">Flood</a></h3></div><div id="footer">Imprint</div></body></html>')
    assert main_text(page, model).split("\n\n") == ["Harbour", *blocks]


def test_pages_without_an_article_are_empty(model):
    assert main_text(None, model) == main_text("", model) == main_text("<nav><a href='/'>Home</a></nav>", model) == ""
