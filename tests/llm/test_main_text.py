"""Pages that leave out end tags."""

from __future__ import annotations

import time

import pytest

from starkeep.llm.main_text import extract, labelled_pages, leaf_blocks, train_field


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>Name</title><meta charset=utf-8><body><p>Article</p></body></html>",
        "<head><title>Name</title><script>write('<div>')</script><p>Article</p>",
        "<head><script>let a = 1<body><p>Article</p>",
        "<body><div><script>let a = 1</div><p>Article</p>",
        "<body><button><p>Article</p>",
        "<body><button><p>Article</p><button>Send</button>",
        "<body><select></div><p>Article</p>",
        "<body><noscript><p>Article</p>",
        "<body><object data=a><p>Article</p>",
    ],
)
def test_text_after_unclosed_hidden_elements_stays(page):
    assert [block.text for block in leaf_blocks(page)] == ["Article"]


#: Pages written by hand for the test, with the text that should remain.
PAGES = {
    """<!doctype html><html><head><title>Bridge</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
    <article><h1>The old bridge</h1><p>It was built in   1820 &amp; carries the road over the river.</p>
    <div class="ad">Buy boots now!</div><p>Every spring it is painted again.</p></article>
    <div class="comments"><p>First!</p></div><footer>Copyright</footer></body></html>""": "The old bridge\nIt was built in 1820 & carries the road over the river.\nEvery spring it is painted again.",
    """<body><header>My site</header><main><h2>Soup</h2><p>Boil the water, then add salt and the leeks.</p></main>
    <aside class="sidebar">Popular posts</aside></body>""": "Soup\nBoil the water, then add salt and the leeks.",
}


def test_hand_made_pages():
    field = train_field(labelled_pages(300))
    assert {page: extract(page, field) for page in PAGES} == PAGES


def test_many_unclosed_tags_take_little_time():
    started = time.process_time()
    blocks = leaf_blocks("<div class='story'>word" * 100_000)
    assert len(blocks) == 100_000 and blocks[-1].inside == {"story"}
    assert time.process_time() - started < 20
