"""Main text of pages made up for these tests."""

import time

import pytest

from quotelens.llm.html_text import main_text

BODY = "Long sentence about the topic of the page. " * 5


@pytest.mark.parametrize("page, text", [
    (f'<p class="share">Share<p>{BODY}', "B"),
    (f'<ul><li class="promo">Buy<li>{BODY}</ul>', "B"),
    (f'<table><tr><td class="ad">Buy<td>{BODY}<tr><td>End</table>', "B\nEnd"),
    (f'<form><div class="menu">Home</div><p>{BODY}</p><input></form>', "B"),
    (f'<div><p>{BODY}</p></div><form><p>Your name</p></form>', "B"),
    (f'<nav><a>Home</a><article><p>{BODY}</p></article>', "B"),
    (f'<article><div class="article-header"><h1>Title</h1></div><p>{BODY}</p></article>', "Title\nB"),
    (f'<article><header><h1>Title</h1></header><p>{BODY}</p></article>', "Title\nB"),
    (f'<a href="#c">Skip to content</a><article><p>{BODY}</p><p>All rights reserved.</p></article><p>© 2024 X</p><p>All rights reserved</p>',
     "B\nAll rights reserved."),
    (f'<div class="post comments-open"><p>{BODY}</p></div><ol class="comment-list"><li>{BODY * 9}<li>Me too</ol>', "B"),
    (f"<p>{BODY} 3 < 4 &amp; 5 &lt; 6</p>", "B 3 < 4 & 5 < 6"),
    (f'<a title="a > b" href=x>Home</a><script>"</p>"</SCRIPT ><p>{BODY}</p><!-- <p>gone</p>', "B"),
])
def test_what_stays(page, text):
    assert main_text(page).replace(BODY.strip(), "B") == text


@pytest.mark.parametrize("name", ["site-header", "site-footer", "cookie-banner", "ad-slot", "related-posts", "comment-list", "share_buttons"])
def test_surroundings_with_joined_names_go(name):
    page = f'<div class="{name}"><article>{BODY}</article><p>{BODY}</p></div>'
    assert main_text(f'{page}<div class="content has-sidebar"><p>{BODY}</p><p>End.</p></div>{page}') == f"{BODY.strip()}\nEnd."


@pytest.mark.parametrize("part", ["<script ", "<a '\"", '<div class="', "<", "<!--", "</div>", "<div>", "<svg>", "<p class=ad>x", "&#"])
def test_a_megabyte_of_broken_tags_takes_no_more_than_its_length(part):
    seconds = []
    for size in (250_000, 1_000_000):
        start = time.process_time()
        main_text(part * (size // len(part)))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0] + 0.5
