"""Tests for HTML text extraction. All pages, ads and reader comments are synthetic."""

import pytest

from sluicebox.llm.html_blocks import split_blocks
from sluicebox.llm.html_text import extract_main_text, labelled_blocks, train_block_tree
from tests.llm import plain
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string, text int, blocks int"
FIRST, SECOND, OTHER = (plain.generate_text(seed, 45) for seed in range(3))
BODY = (
    f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND} <a href=x>a link</a></p>"
)
TEXT = f"A title\n{FIRST}\nShort.\n{SECOND} a link"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"

LAYOUTS = [
    f"""<html><head><title>T</title></head><body class="has-sidebar"><header>{OTHER}</header>
    <nav>{MENU}</nav><article>{BODY}<aside>{OTHER}</aside><footer>{OTHER}</footer></article>
    <section id=comments><article><p>{OTHER}</article></section><footer>{OTHER}""",
    f"""<div class="cookie-notice">{OTHER}</div><div id=menu>{MENU}</div><div class="with-sidebar">
    <div class="post-content">{BODY}<div class="ad">{OTHER}</div></div><div class=sidebar>{OTHER}
    </div></div><div class=comment><div class=content>{OTHER}</div></div><div>{OTHER}</div>""",
    f"""<main>{BODY}<form><label>{OTHER}</label><textarea><p>x</textarea></form>
    <p hidden>{OTHER}<p><a href=y>Read another story about this</a></main>""",
    f"<table><tr><td>{MENU}<td>{BODY}</table>{MENU}<div>All rights reserved by the owners</div>",
    f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div>",
    f"<form id=page><nav>{MENU}</nav><article>{BODY}</article></form>",
    f"<article><header>{BODY[:16]}</header>{BODY[16:]}",
    BODY,
    f"""<div class=cookieBanner>{OTHER}</div><div id=topnav>{OTHER}</div><div id=maincontent>{BODY}
    <div class=adbox>{OTHER}</div><ol class=commentlist><li>{OTHER}</ol>
    <div class=side_bar>{OTHER}</div><p style="Visibility: hidden">{OTHER}</div>""",
    f"<div class=hasSidebar>{BODY}</div><div class=userComments>{OTHER}</div>",
    f"<div class=post><div class=entry-header>{BODY[:16]}</div>{BODY[16:]}</div>",
    f"""<div class="layout sidebar-right"><article>{BODY}<div class=ad>{OTHER}</div></article>
    <div class=comments><article><p>{OTHER}</article></div></div>""",
    f"<nav>{MENU}</nav><div class=ad>{OTHER}<article>{BODY}</article>",
    f"<div class=promo><article><h1>Teaser</h1>{OTHER * 4}</article></div><article>{BODY}",
    f"<div>{BODY}</div><div class=related><article><h1>Teaser</h1>{OTHER}</article></div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(labelled_blocks(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("a<B>b</b> \n c<br>d<p>e<p>f</div>g", ["ab c", "d", "e", "f", "g"]),
        (
            "&lt;p&gt;&amp;amp;&nbsp;&#x1F600;&#233;&bogus; &amp",
            ["<p>&amp; 😀é&bogus; &"],
        ),
        ('a<script>x="</p><p>"</SCRIPT >b<!-- <p>c -->d<style>p{}', ["abd"]),
        (
            "<p title='a>b'>1 < 2 <3</p><svg><text>no</text></svg><p class=",
            ["1 < 2 <3"],
        ),
        ("<p>a<button>no</button>b<select><option>no</select>c<svg/>d", ["abcd"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<!--" * 50_000, ["deep"]),
        (f"<div class={'x' * 500_000}>a", ["a"]),
    ],
    ids=[
        "blocks",
        "references",
        "unseen",
        "brackets",
        "controls",
        "hostile",
        "long class",
    ],
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_extracts_article_from_common_layouts(frame, tree):
    pages_df = frame(
        PAGES_SCHEMA, [(n, "u", page, 0, 0) for n, page in enumerate(LAYOUTS)]
    )
    assert [row.text for row in extract_main_text(pages_df, tree).collect()] == [
        TEXT
    ] * len(LAYOUTS)


def test_handles_edge_case_rows(frame, tree):
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{MENU}</nav>", ""),
        *[(None, "u", "just text", "just text")] * 2,
        (4, "u", "<article>" + "<p>again" * 30_000, "\n".join(["again"] * 30_000)),
    ]
    pages_df = frame(PAGES_SCHEMA, [(*case[:3], 0, 0) for case in cases])
    assert to_multiset(extract_main_text(pages_df, tree)) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()
