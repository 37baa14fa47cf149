"""Page extraction on layouts and names that the labelled pages don't hold. All pages are made up for the test."""

import pytest

from strata.llm import extraction
from strata.llm.labelled_pages import labelled_pages

TEXT = "The ferry will not sail on Sunday. Tickets stay valid for a month."
SHORT = "<p>The ferry will not sail on Sunday.</p><p>Tickets stay valid for a month.</p>"
MENU = "<ul><li><a href='/'>Start</a></li><li><a href='/n'>News</a></li></ul>"


@pytest.fixture(scope="module")
def model():
    return extraction.train(labelled_pages())


@pytest.mark.parametrize("body", [
    f"<div class='menu'>{MENU}</div><div class='content'>{SHORT}</div><div class='footer'>Copyright 2020</div>",
    f"<div class='site-nav'>{MENU}</div><div class='post-content'>{SHORT}</div><div class='promo-box'><p>Buy two lamps and pay for one.</p></div>"
    "<div class='site-footer'><p>All rights reserved.</p></div>",
    f"<nav>{MENU}</nav><div>{SHORT}</div><footer>Imprint</footer>",
    f"<nav>{MENU}</nav><div class='post-text'>{SHORT}</div><div class='user-comments'><p>Thanks, that helped me.</p></div>",
    f"<header class='c-masthead'>{MENU}</header><article class='c-story'>{SHORT}<div class='c-ad-unit'>Try our soap.</div></article><footer class='c-foot'>Imprint</footer>",
    f"<table><tr><td class='leftmenu'>{MENU}</td><td class='maintext'>{SHORT}</td></tr></table>",
    f"<header>{MENU}</header><div class='article-content'>{SHORT}</div><div class='sponsored-links'><p>Win a car today.</p></div><footer>2020</footer>",
])
def test_short_article_among_other_parts(model, body):
    assert extraction.main_text(f"<html><body>{body}</body></html>", model) == TEXT
