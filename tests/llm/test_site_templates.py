"""Tests for main-text extraction on synthetic HTML pages."""

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.site_templates import learn_templates, with_main_text
from matchlake.llm.tasks.main_text import articles
from tests.llm.support import assert_extras_untouched, make_df, prose, read_rows

BOILERPLATE_NOTICE = "Our weekly letter brings every story to your door."
HTML_FRAGMENTS = [
    *"<>/=\"' &#;a",
    *"<p>|</p>|<div |</div>|<!--|<article>|<h1>|<a href>|</a>".split("|"),
]


def extract_without_template(html):
    """Extract the main text of a page whose host has no template."""
    null_array = pa.nulls(1, pa.list_(pa.int64()))
    return articles(pa.array([html.encode()]), null_array, null_array)[0][
        "text"
    ].as_py()


def make_paragraph(seed):
    return " ".join(prose(seed, 25).split())


def make_non_semantic_page(seed, *extra_paragraphs):
    """Build a page whose markup does not distinguish the article from the boilerplate."""
    advert = f"<div>{make_paragraph(f'advert {seed % 4}')[:40]}</div>"
    body = "".join(
        f"<p>{text}</p>"
        for text in (BOILERPLATE_NOTICE, make_paragraph(seed), *extra_paragraphs)
    )
    return f"<div><p>The Daily Example</p></div><div>{body}{advert}</div><p>Printed in Examplia</p>"


def extract_page_texts(spark, rows, **options):
    extracted_rows = with_main_text(make_df(spark, "pages", rows), **options).collect()
    return {row.page_id: row.text for row in extracted_rows}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;lt; &#233;&#x1F642; <p></p>e",
            "a bc d &lt; é🙂\ne",
        ),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c -->1 < 2",
            "1 < 2",
        ),
        (
            "<li>a<li>b<table><tr><td>c<td>d<tr><td>e</table><p><b>f<p>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        ("<p title='a > b'>x</p></div></p><p hidden>y</p><button>z</button>", "x"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>body</p><footer>f</footer>",
            "body",
        ),
        (
            "<article><header><h1>T</h1></header><p>a</p><aside>s</aside></article><p>z</p>",
            "T\na",
        ),
        (
            "<main><h1>T</h1><article><p>body</p></article><form>f</form></main>",
            "T\nbody",
        ),
        (
            "<article><p>a<div id=readerComments><article>a reply</article></div></article>",
            "a",
        ),
        (
            "<form><div class='sidebar-wrap'><article><h1>T</h1><p>a</article></div></form>",
            "T\na",
        ),
        (
            "<div class='post tag-ads'><p>a <span class=ad>x</span></p></div><a href=/>Home</a>",
            "a",
        ),
        (
            "<article><p><a href=/x>link</a><pre><span class=comment># c</span></pre>",
            "link\n# c",
        ),
        (
            "<div><h1>T</h1><p>the whole story</p></div><div>other</div>",
            "T\nthe whole story",
        ),
        ("<header><h1>A very long site name</h1></header><p>a</br>b", "a b"),
        ("<div>top</div><article></article><div>bottom</div>", ""),
        ("<div>a long piece of something else</div><article><p>a</article>", "a"),
        (
            "<article class='post comments-open'><h2 id=notice>Notice</h2>a</article>",
            "Notice\na",
        ),
        (
            "<div class=content-sidebar-wrap><article>a</article><div class=sidebar>s</div>",
            "a",
        ),
        ("<form><h2>T</h2><p>a</p><input></form>", "T\na"),
        ("<nav>n</nav><div class=sidebar><h3>Most read</h3>a long list</div>", ""),
        pytest.param(
            "<div>" * 50_000 + "deep&#" + "9" * 5000, "deep\ufffd", id="extreme"
        ),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert extract_without_template(html) == text


@pytest.mark.parametrize(
    "before, text", [("", ""), ("<article><p>Story</p></article>", "Story")]
)
def test_handles_empty_trailing_heading(before, text):
    assert extract_without_template(f"{before}<h1><article>") == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(html):
    text = extract_without_template(html)
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_removes_recurring_subtrees_per_host(spark):
    quote = [make_paragraph("quote")]
    rows = [
        (n, f"https://A.example:8/{n}", make_non_semantic_page(n, *quote * (n < 5)))
        for n in range(20)
    ]
    actual = extract_page_texts(
        spark, [*rows, (20, "https://b.example/", make_non_semantic_page(20))]
    )
    for page_id in range(20):
        assert actual[page_id].split("\n") == [
            make_paragraph(page_id),
            *quote * (page_id < 5),
        ]
    assert BOILERPLATE_NOTICE in actual[20] and "The Daily Example" in actual[20]


def test_learned_templates_apply_to_unseen_pages(spark):
    crawl_df = make_df(
        spark,
        "pages",
        [(n, "//a.example/", make_non_semantic_page(n)) for n in range(12)],
    )
    unseen_pages = [(99, "http://a.example/new", make_non_semantic_page(99))]
    assert extract_page_texts(
        spark, unseen_pages, templates=learn_templates(crawl_df)
    ) == {99: make_paragraph(99)}


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    article = f"<article><h1>Title</h1><p>{make_paragraph(1)}</p></article>"
    rows = [
        (n, f"http://a.example/?ref={n}", f"{article}<p>Visitor {n}</p>")
        for n in range(10)
    ]
    assert set(extract_page_texts(spark, rows).values()) == {
        f"Title\n{make_paragraph(1)}"
    }


def test_pages_with_shared_heading_are_not_treated_as_duplicates(spark):
    pages = (
        f"<main><h1>News</h1><p>{make_paragraph(n)}</p><p>{BOILERPLATE_NOTICE}</p></main>"
        for n in range(6)
    )
    actual = extract_page_texts(
        spark, [(n, "http://a.example/", html) for n, html in enumerate(pages)]
    )
    assert actual == {n: make_paragraph(n) for n in range(6)}


def test_handles_edge_case_rows(spark):
    long_text = " ".join(prose("long", 200_000).split())
    rows = [
        (1, "http://a/", None),
        *[(2, None, "<p>x")] * 2,
        (None, "?", ""),
        (3, "", long_text),
    ]
    actual = with_main_text(make_df(spark, "pages", rows, clashing=True)).collect()
    expected = [(1, ""), (2, "x"), (2, "x"), (None, ""), (3, long_text)]
    assert Counter((row.page_id, row.text) for row in actual) == Counter(expected)
    assert_extras_untouched(actual)


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def build_expected_row(page_id, url, html):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    actual = [tuple(row)[:4] for row in queries.main_texts(spark, sample_dir).collect()]
    assert sorted(actual) == sorted(build_expected_row(*page) for page in pages)
