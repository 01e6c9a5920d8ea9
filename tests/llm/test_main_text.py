"""Tests for extracting full articles without boilerplate. All pages built here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows, create_df
from tests.llm.corpora import prose, with_conflicting_columns
from wardtally.llm.main_text import extract_main_text, find_content_paths
from wardtally.llm.page_outline import Outline
from wardtally.llm.queries import page_texts, read_corpus_table

BODY, OTHER = prose(1, 40), prose(2, 200)
MENU = "<ul>" + "<li><a href=/x>Section</a>" * 4 + "</ul>"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def extract_best_container_text(page: str) -> str:
    outline = Outline(page)
    return outline.text_in([outline.best_container()])


def extract_best_path_text(page: str) -> str:
    outline = Outline(page)
    return outline.text_in(outline.at_path(outline.path_to(outline.best_container())))


@pytest.mark.parametrize(
    "layout",
    [
        "<header>{other}</header><nav>{menu}</nav><article>{article}</article><footer>{other}",
        "<main><article>{article}<aside>{other}</aside><form>{other}</form></article></main>",
        "<div id=sideBar>{other}</div><div>{article}</div><div class='user-comments'>{other}</div>",
        "<article>{article}<section id=comments><article>{other}</article></section></article>",
        "<form><div class='layout sidebar-left'><div class=post>{article}</div></div></form>",
        "<TABLE><TR><TD>{menu}<TD>{article}<TR><TD>(c) Someone</TABLE>",
        "<div role=dialog>{other}</div>{article}<div class=ad>{other}</div>{menu}",
        "<div>{article}<p hidden>{other}<p style='display: none'>{other}</div>",
        "<script>a = '<p>{other}</p>'</script><!-- <p>{other} --><div title='a>b'>{article}</div>",
        "<article><header><h1>Title</h1></header><div class=entry-content>{body}</div></article>",
        "<div class=story><div class=header><h1>Title</h1></div><p>{body}</div>",
        "<main>{article}<div class=z9><h2>12 Comments</h2><p>{other}</div></main>",
        "<div class=z1>{article}<div class=z2><small>Advertisement</small><p>{other}</div></div>",
        "<div class=col>{menu}</div><div class=col>{article}</div><div class=col id=side>{other}",
        "<div class=box>{article}</div><div class=box><h3>Comments</h3><p>{other}</div>",
        "<article><h1>Title</h1><div class=row><div class=content><p>{body}</div></div></article>",
        "<div class=post><div class=top><h1>Title</h1></div><div class=text><p>{body}</div></div>",
        "<div class=topnav>{other}</div><div>{article}<p class=adslot>{other}</div>",
        "<div>{article}<div id=commentbox>{other}</div></div><div class=sitefooter>{other}</div>",
        "<div>{article}<div itemprop=comment><p>{other}</div></div>",
        "<div>{article}<div><h3>Related articles</h3><p>{other}</div></div>",
        "<div>{article}<video>No video here</video><label>Your address <input></label></div>",
    ],
)
def test_extracts_article_from_layout(layout):
    page = layout.format(
        article=f"<h1>Title</h1><p>{BODY}</p>", body=BODY, other=OTHER, menu=MENU
    )
    assert (
        extract_best_container_text(page)
        == extract_best_path_text(page)
        == f"Title\n{BODY}"
    )


@pytest.mark.parametrize(
    "name", ["commentary", "address", "shadow", "naval", "inside", "thread"]
)
def test_keeps_classes_that_only_resemble_boilerplate(name):
    assert (
        extract_best_container_text(f"<div><p>{BODY}<p class={name}>End</div>")
        == f"{BODY}\nEnd"
    )


def test_keeps_comments_in_highlighted_code():
    code = "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>"
    assert (
        extract_best_container_text(f"<article><p>{BODY}{code}</article>")
        == f"{BODY}\nx = 1 # one"
    )


def test_drops_nested_articles_unless_they_are_the_only_content():
    nested = f"<article><p>{BODY}</article>" * 2
    assert (
        extract_best_container_text(
            f"<article><h1>Title</h1><p>{OTHER}{nested}</article>"
        )
        == f"Title\n{OTHER}"
    )
    assert (
        extract_best_container_text(f"<article><h1>Live</h1>{nested}</article>")
        == f"Live\n{BODY}\n{BODY}"
    )


def test_site_name_is_not_used_as_title():
    page = (
        f"<div><div class=z1><h1>Site</h1></div><div class=post><p>{BODY}</div></div>"
    )
    assert extract_best_container_text(page) == BODY


def test_keeps_all_parts_of_multipart_article():
    page = f"<div class=part><p>{OTHER}</div><div class=ad>Buy</div><div class=part><p>End</div>"
    assert extract_best_path_text(page) == f"{OTHER}\nEnd"


def test_heading_within_article_is_not_treated_as_boilerplate():
    assert (
        extract_best_container_text(f"<div><p>{BODY}<h2>Comments</h2>End</div>")
        == f"{BODY}\nComments\nEnd"
    )


def test_handles_block_elements_character_references_and_whitespace():
    page = """<article><p>A &amp;amp; <b>b</b>old\n&lt;p&gt;&nbsp; 1 < 2<br>caf&#233;<p> <p>
        <a href=x>Link</a><ul><li>one<li>two</ul><blockquote>said</blockquote>tail</article>"""
    assert (
        extract_best_container_text(page)
        == "A &amp; bold <p> 1 < 2\ncafé\nLink\none\ntwo\nsaid\ntail"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / <p> </p> <div </div> <td> <li> = ' <!-- <style> a".split()
        )
    )
)
def test_container_path_round_trips_for_malformed_html(fragments):
    outline = Outline("".join(fragments))
    container = outline.best_container()
    assert container in outline.at_path(outline.path_to(container))


def test_host_content_path_takes_precedence_over_longer_sidebar(spark):
    def make_page(page_id: int, article: str, sidebar: str) -> str:
        return f"<div class='k7 item-{1000 + page_id}'><p>{article}</div><div class=q2><p>{sidebar}"

    rows = [
        (n, f"https://Site.example/{n}", make_page(n, OTHER, "Brief")) for n in range(5)
    ]
    rows += [
        (5, "http://me@site.example:80/5", make_page(5, "Short news", OTHER)),
        (6, "https://site.example/6", make_page(6, "", OTHER)),
        (7, "https://site.example/7", f"<section>{BODY}</section>"),
        (8, "https://elsewhere.example/", make_page(8, "Short news", OTHER)),
    ]
    pages = create_pages_df(spark, rows)
    assert collect_sorted_rows(find_content_paths(pages)) == [
        ("site.example", ["div.item-*.k7", "div.q2"])
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    ]
    assert texts == [*[OTHER] * 5, "Short news", "", BODY, OTHER]


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1])
def test_handles_edge_case_rows(spark, configure, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    long_text = prose(3, 50_000)
    cases = [
        (1, None, "<p>No address 😀", "No address 😀"),
        (2, "not a url", None, ""),
        (3, "http://a.example", "", ""),
        (
            4,
            "http://a.example",
            f"<header><h1>Site</h1></header>{MENU}<footer>Only this",
            "",
        ),
        (5, "http://a.example", "<div>" * 20_000 + long_text, long_text),
        *[(None, "http://b.example", "Bare text", "Bare text")] * 2,
    ]
    result = extract_main_text(create_pages_df(spark, [case[:3] for case in cases]))
    assert_same_rows(
        collect_sorted_rows(result),
        [(*case[:2], case[3], len(case[3])) for case in cases],
    )


def test_invalid_utf8_becomes_replacement_characters(spark):
    # These pages are deliberately corrupted for the test: one is Latin-1, and one is truncated.
    raw_df = create_df(
        spark, [(1, b"<p>caf\xe9 noir"), (2, b"<p>5 \xe2\x82")], "id bigint, raw binary"
    )
    pages = raw_df.selectExpr(
        "id AS page_id", "'http://a.example' AS url", "string(raw) AS html"
    )
    texts = collect_sorted_rows(extract_main_text(pages), "page_id", "text")
    assert texts == [(1, "caf\ufffd noir"), (2, "5 \ufffd")]


def test_handles_numeric_character_references_of_any_length():
    page = f"<p>a&#{'9' * 5000};b&#{'0' * 5000}233;c&#{'0' * 5000};d&#x{'0' * 5000}E9;"
    assert extract_best_container_text(page) == "a\ufffdbéc\ufffddé"


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    expected = [(page_id, extract_article(page)) for page_id, page in pages]
    assert (
        collect_sorted_rows(page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
