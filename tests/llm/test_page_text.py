"""Page text on made-up pages: what a wrapper must decide, and awkward markup."""

from __future__ import annotations

import random
import time

from cohortlens.llm.page_text import main_texts, parse

WORDS = "river stone cloud garden window paper train winter market bridge letter summer island copper".split()


def say(seed: object, n: int = 12) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=n))


def texts(*pages: str | None) -> list[str]:
    return main_texts([parse(p) for p in pages])


def test_names_do_not_silence_the_page_or_its_article():
    html = '<body class="has-sidebar"><div class="sidebar-layout"><article class="post comments-open"><h1>T</h1><p>Text.</p></article>' \
           '<div class="sidebar">More</div></div></body>'
    assert texts(html) == ["T\nText."]
    assert texts('<div class="share-page">All of it</div>') == ["All of it"]
    assert texts('<p>Said here</p><div class="comments"><p>Me too</p></div>') == ["Said here"]


def test_article_for_a_teaser_only():
    teaser = '<article>Read this too</article><div><h1>T</h1><p>{}</p></div>'
    assert texts(teaser.format(say(1))) == [f"Read this too\nT\n{say(1)}"]
    usual = [f"<article><h1>{i}</h1><p>{say(i, 30)}</p></article><div>x{i}</div>" for i in range(8)]
    got = texts(*usual, '<article>Short</article><section><p>' + say("new") + "</p></section>")
    assert got[:8] == [f"{i}\n{say(i, 30)}" for i in range(8)] and got[8] == f"Short\n{say('new')}"


def test_constant_text_in_an_article_is_template_wherever_it_stands():
    pages = [f"<article><h1>Page {i}</h1>" + "".join(f"<p>{say((i, j))}</p>" for j in range(i % 4 + 1))
             + "<p>Support us with a gift.</p><p>Last %d</p></article>" % i for i in range(9)]
    for i, text in enumerate(texts(*pages)):
        assert text == "\n".join([f"Page {i}", *(say((i, j)) for j in range(i % 4 + 1)), f"Last {i}"])


def test_copies_of_one_article_do_not_become_template():
    body = "".join(f"<p>{say(j)}</p>" for j in range(5))
    got = texts(*(f"<div><h1>Copy {i}</h1>{body}<p>Seen {i} times</p></div>" for i in range(12)))
    assert got == ["\n".join([f"Copy {i}", *map(say, range(5)), f"Seen {i} times"]) for i in range(12)]


def test_left_out_inline_elements_do_not_split_a_block():
    assert texts('<p>One <span class="share">Share <span>this</span></span>two<script>x()</script> thr<b>ee</b></p>four') == \
        ["One two three\nfour"]


def test_deep_pages_and_pages_that_differ_on_many_levels():
    deep = "<div>" * 5000 + "bottom" + "</div>" * 5000
    assert texts(deep, deep.replace("bottom", "other")) == ["bottom", "other"]
    levels = lambda a, b, inner: "".join(f"<{a}>x</{a}><{b}>y<section>" for _ in range(40)) + inner
    start = time.monotonic()
    got = texts(levels("p", "div", "one"), levels("ul", "div", "two"), levels("div", "ul", "three"))
    assert time.monotonic() - start < 20 and [t.rsplit("\n", 1)[1] for t in got] == ["one", "two", "three"]
    wide = "".join(f"<{random.Random(i).choice(['p', 'div', 'ul'])}>{i}" for i in range(600))
    assert texts(wide, wide.replace("<p>", "<h2>"))[0].split("\n") == [str(i) for i in range(600)]


def test_empty_and_broken_markup():
    assert texts(None, "", "<", "</p></div>x", "<table><tr><td>a<td>b", "<!-- no --><p hidden>no</p>&eacute;&#x41;") == \
        ["", "", "<", "x", "a\nb", "éA"]
