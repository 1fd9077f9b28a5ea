"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import random

import pytest

from tablewarden.llm.html_blocks import parse_page
from tablewarden.llm.style_tree import extract_main_text
from tablewarden.llm.tables import CORPUS_TABLES
from tests.helpers import make_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.llm.plain import generate_text


def make_pages_df(spark, pages):
    return make_df(
        spark,
        CORPUS_TABLES["pages"],
        [(page_id, *page) for page_id, page in enumerate(pages)],
    )


def extract_texts(spark, pages, **options) -> list[str]:
    return [
        row.text
        for row in collect_sorted_by_id(
            extract_main_text(make_pages_df(spark, pages), **options), "page_id"
        )
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t b&nbsp;&amp; &#233;&lt;i&gt;<br>c</p>", ["a b & é<i> c"]),
        ("<p>un<b>bro<i>ken</b> text</i><p>next", ["unbroken text", "next"]),
        (
            '<script>var t = "</p><p>no";</script><style>p {}</style><!-- no -->yes',
            ["yes"],
        ),
        (
            "<ul><li>one<ul><li>two</ul>three<li>four</ul>",
            ["one", "two", "three", "four"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("</div></p>a</span>b<hr>c", ["ab", "c"]),
        (
            'a <span hidden>x</span><button>x</button>b<div style="display: none"><p>x</div>c',
            ["a b", "c"],
        ),
        ("<b><p>a</b>b</p>", ["ab"]),
        ("<title>x</title><![if odd]><![>a<![CDATA[x]]>b", ["ab"]),
        ('cut <a href="http://', ["cut"]),
        ("1 < 2 &amp", ["1 < 2 &"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_text_blocks(html, blocks):
    assert [text for _, text in parse_page(html)[1]] == blocks


def test_parses_random_malformed_html():
    rng = random.Random(0)
    parts = "<p> </p> <div </div> > < <li> <td> </ <! <![ ]]> <? & &#x; &#99999999; <svg/> <button> word".split()
    parts += ["\x00", '"', "'", " "]
    for _ in range(2000):
        containers, blocks = parse_page("".join(rng.choices(parts, k=12)))
        assert all(0 <= node < len(containers) and text for node, text in blocks)


def test_learns_template_per_host_without_semantic_markup(spark, nothing_is_small):
    ads = [generate_text(900 + n, 8) for n in range(3)]

    def make_page(page_id: int) -> tuple[str, list[str]]:
        body = [
            generate_text(1000 * part + page_id, 30)
            for part in range(1, 2 + page_id % 3)
        ]
        article = [generate_text(page_id, 4), *body, "The end."]
        paragraphs = "".join(f"<p>{text}</p>" for text in article[1:])
        html = f"""
            <div><div>Home | News | Contact</div><div>{ads[page_id % 3]}</div></div>
            <div><div><h1>{article[0]}</h1></div>
            <div>{paragraphs}<div>Liked it? Tell {page_id} friends!</div></div></div>
            <div><div>{generate_text(950, 30)}</div><div>{generate_text(2000_000 + page_id, 2)}</div></div>
            Page {page_id} of our site"""
        return html, article

    pages = [
        (f"https://Big.example/{page_id}", make_page(page_id)[0])
        for page_id in range(60)
    ]
    *texts, other_host_text = extract_texts(
        spark, [*pages, ("https://other.example/", make_page(0)[0])], trust_markup=False
    )
    assert texts == ["\n\n".join(make_page(page_id)[1]) for page_id in range(60)]
    assert other_host_text.startswith("Home | News | Contact")


def test_markup_identifies_boilerplate_that_entropy_misses(spark):
    html = """
        <form><div class="layout has-sidebar">
        <header>Site</header><nav>Menu</nav><div id="cookieNotice">Cookies</div><div role="navigation">More</div>
        <article><header><h1>Title</h1></header><p class="lead">First of all</p><div class="ad">Buy</div>
        <p>Second paragraph, which is longer than all the rest of this page taken together</p></article>
        <section class="comments"><article>A reader's comment, which may well be longer than the article that it is
        about, and which differs from page to page just as much</article></section>
        <aside>Side</aside><form><label>Name</label></form><footer>Foot</footer></div></form>"""
    (text,) = extract_texts(spark, [("http://single.example/", html)])
    assert [block[:12] for block in text.split("\n\n")] == [
        "Title",
        "First of all",
        "Second parag",
    ]


def test_removes_link_lists_and_content_outside_article_tag(spark):
    text = generate_text(1, 40)
    links = "<ul><li><a href=1><b>One</a><li><a href=2>Two</a></ul>"
    pages = [
        ("http://a/", f"{links}<div><a name=top><p>{text}</div>"),
        (
            "http://b/",
            f"<div><h1>Title</h1></div><article><p>{text}{links}</article><div>{generate_text(2, 30)}</div>",
        ),
    ]
    assert extract_texts(spark, pages) == [text, f"Title\n\n{text}\n\nOne\n\nTwo"]


def test_preserves_list_in_frequently_duplicated_article(spark):
    bodies = [f"{generate_text(0, 40)}<ul><li>Item</ul>"] * 20 + [
        generate_text(seed, 40) for seed in range(1, 41)
    ]
    pages = [("http://a/", f"<div>Menu</div><div>{body}</div>") for body in bodies]
    texts = extract_texts(
        spark,
        pages + [("http://all-alike/", html) for _, html in pages[:20]],
        trust_markup=False,
    )
    assert texts == [
        body.replace("<ul><li>", "\n\n").removesuffix("</ul>")
        for body in bodies + bodies[:20]
    ]


def test_edge_case_rows_and_conflicting_columns(spark):
    duplicate_page = (
        "http://copies.example/",
        f"<div>Menu</div><div><p>{generate_text(1, 40)}</div>",
    )
    paragraphs = [generate_text(seed, 50) for seed in range(3000)]
    pages = [
        (None, None),
        ("", ""),
        (None, "<p>no host"),
        ("x://h", "<nav>only</nav>"),
        ("h", "<p>".join(paragraphs)),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_pages_df(spark, pages + [duplicate_page] * 30), "text", "host"
        )
    )
    rows = collect_sorted_by_id(extracted_df, "page_id")
    assert [row.text for row in rows] == [
        "",
        "",
        "no host",
        "",
        "\n\n".join(paragraphs),
    ] + [generate_text(1, 40)] * 30
    assert "html" not in extracted_df.columns
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert extract_texts(spark, []) == []
