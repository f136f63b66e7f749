"""Tests for full article extraction with and without semantic markup. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import jobs
from panelcast.llm.html_page import ROOT_TOKEN, parse_page
from panelcast.llm.html_slots import extract_main_text, extract_page_tokens
from panelcast.llm.html_templates import TemplateExtractor
from panelcast.runtime import create_local_df
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import rows_of

SCHEMA = "page_id bigint, url string, html string"
QUOTED = "A passage that several articles quote."


def extract_single_page(page: str) -> str:
    return extract_main_text(parse_page(page.encode()), set(), set())


def make_article(page_id: int) -> list[str]:
    quoted = [QUOTED] * (page_id % 2)
    return [
        f"Story {page_id}",
        *(make_text(page_id * 9 + n, 12) for n in range(1 + page_id % 3)),
        *quoted,
    ]


def make_unmarked_page(page_id: int) -> str:
    """Build a page with more boilerplate than article, detectable only by cross-page repetition."""
    title, *paragraphs = make_article(page_id)
    promo = f"<div class=k><p>{make_text(-3, 40)}</p></div>" * (page_id % 3 == 0)
    return (
        f"<div><p>{make_text(-1, 90)}</p></div><div><b>Today:</b> {make_text(500 + page_id, 2)}</div>"
        f"<div><h2>{title}</h2><p>{'<p>'.join(paragraphs)}</p>{promo}<p>Tell a friend!</div>"
        f"<div><p>{make_text(-2, 50)}</div>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp;lt; &#x41;&copy\n\t a < b", "plain &lt; A© a < b"),
        (
            "<P>un<B>bro</b>ken<br>line<p>next<li>a<li>b</ul></span>",
            "unbroken line next a b",
        ),
        ("<title>t</title><script>x='</p>'</SCRIPT >a<!-- <p>c -->b<style>p{}", "ab"),
        (
            '<p title="a>b">x</p><p hidden>y</p><p style="display: none">z<p>w<!-- open',
            "x w",
        ),
        (
            "<header>h</header><main><header><h1>T</h1></header><p>x</main><footer>f",
            "T x",
        ),
        (
            "<article>a<aside>s</aside><form>f</form><span class=ad>z</span> b</article>o",
            "a b",
        ),
        (
            "<article><p>a</p><article>reply</article></article><div id=comments><article>c",
            "a",
        ),
        (
            "<div class=cookie-notice>n</div><p>a <a href=x>link</a><ul><li><a href=y>m",
            "a link",
        ),
        (
            "<form><div class=page-sidebar><h1>Title</h1><p>body</div><nav>n</nav>",
            "Title body",
        ),
        (
            "<article class='tag-ads'><table><tr><td>1<td>2<tr><td>3</table></article>",
            "1 2 3",
        ),
        (
            "<div class=part><p>a much longer part</div><div class=part><p>b",
            "a much longer part b",
        ),
        (
            "<div><h1>T</h1><p>the story</div><div><p>a reply</div><div><p>an ad",
            "T the story",
        ),
        (
            "<div><h1>A very long title</h1></div><div><p>body</div>",
            "A very long title body",
        ),
        ("<article></article><div>outside</div>", ""),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("a &#" + "9" * 5000 + "; <a " * 20_000, "a �"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_single_page(page) == text


@pytest.mark.parametrize(
    ("thread", "record"),
    [
        (
            "<div><h3>Three answers</h3>{}</div>",
            "<div class=x><b>{}</b> wrote:<p>{}</p></div>",
        ),
        (
            "{}",
            "<div class=x><div class=y><a href=u>{}</a></div><div class=z>{}</div></div>",
        ),
        ("<ol>{}</ol>", "<li><p class=y>{}</p><p>{}</p></li>"),
    ],
    ids=["boxed", "beside", "listed"],
)
def test_removes_unmarked_comments_longer_than_article(thread, record):
    body = make_text(1, 60)
    comments = thread.format(
        "".join(record.format(f"Reader {n}", make_text(n, 200)) for n in range(3))
    )
    assert (
        extract_single_page(f"<div><h1>Title</h1><p>{body}</p></div>{comments}")
        == f"Title {body}"
    )


@pytest.mark.parametrize(
    ("lead", "part"),
    [
        (make_text(1, 60), "<div class=x><h2>{}</h2><p>{}</p></div>"),
        ("A short teaser.", "<div class=x><b>{}</b><p>{}</p></div>"),
    ],
    ids=["sections", "interview"],
)
def test_article_sections_are_not_treated_as_comments(lead, part):
    sections = [(f"Part {n}", make_text(n, 80)) for n in range(3)]
    page = f"<div><h1>Title</h1><p>{lead}</p></div>{''.join(part.format(*s) for s in sections)}"
    assert extract_single_page(page) == " ".join(
        ["Title", lead, *map(" ".join, sections)]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from('< > </ p div td article nav a ! -- = " & # x \n'.split(" "))
    )
)
def test_parses_arbitrary_markup(fragments):
    page = "".join(fragments)
    assert extract_page_tokens(parse_page(page.encode()))[0][0] == ROOT_TOKEN
    assert extract_single_page(page) == " ".join(extract_single_page(page).split())


def test_template_extracts_articles_when_markup_heuristics_fail(spark):
    rows = [(n, f"https://News.example/{n}", make_unmarked_page(n)) for n in range(12)]
    expected = [(n, " ".join(make_article(n))) for n in range(12)]
    assert not any(
        extract_single_page(make_unmarked_page(n)) == text for n, text in expected
    )
    pages = create_local_df(spark, rows, SCHEMA)
    assert (
        rows_of(TemplateExtractor().extract(pages).select("page_id", "text"))
        == expected
    )

    template = {
        row.token: row for row in TemplateExtractor().templates(pages).collect()
    }
    token_by_text = {
        b.text: b.token for b in parse_page(make_unmarked_page(3).encode()).blocks
    }
    assert template[token_by_text["Tell a friend!"]].class_id == ROOT_TOKEN
    promo = template[token_by_text[make_text(-3, 40)]]
    assert promo.class_id != ROOT_TOKEN and promo.outer_class_id == ROOT_TOKEN
    assert token_by_text[QUOTED] not in template


def test_learns_template_for_each_host_layout(spark):
    def make_page(page_id: int) -> str:
        markup = (
            f"<div class=x{'y' * (page_id // 12)}>{make_unmarked_page(page_id)}</div>"
        )
        # On the first page, only the layout distinguishes the article from the longer note above it.
        return markup.replace("Today:", make_text(-4, 18)) if page_id == 0 else markup

    rows = [(n, f"https://news.example/{n}", make_page(n)) for n in range(12 * 12)]
    actual = (
        TemplateExtractor()
        .extract(create_local_df(spark, rows, SCHEMA))
        .select("page_id", "text")
    )
    assert rows_of(actual) == [(n, " ".join(make_article(n))) for n in range(12 * 12)]


def test_article_duplicated_across_pages_is_not_treated_as_boilerplate(spark):
    article = f"<div class=x><p>{make_text(1, 30)}</div>"
    rows = [
        (n, "http://a.example", f"{article}<nav>{'<li>menu' * n}</nav>")
        for n in range(5)
    ]
    actual = TemplateExtractor().extract(create_local_df(spark, rows, SCHEMA))
    assert [row.text for row in actual.collect()] == [make_text(1, 30)] * 5


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    long_text = make_text(1, 100_000)
    rows = [
        (1, None, "<p>no host"),
        (2, "http://a.example", None),
        (3, "http://a.example", ""),
    ]
    rows += [(4, "http://b.example", f"<!-- {n} --><p>copied</p>") for n in range(5)]
    rows += [(None, "::", f"<p>{long_text}")]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "text", "host", "_template"
    )
    assert rows_of(
        TemplateExtractor().extract(pages).select("page_id", "text", "host")
    ) == [
        *[(1, "no host", "host"), (2, "", "host"), (3, "", "host")],
        *[(4, "copied", "host")] * 5,
        (None, long_text, "host"),
    ]


def test_extracts_sample_articles(spark, sample_dir):
    def build_expected_row(page) -> tuple:
        inner_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page.page_id, page.url, text, len(text)

    pages = jobs.read_table(spark, sample_dir, "pages").collect()
    assert rows_of(jobs.page_texts(spark, sample_dir)) == sorted(
        map(build_expected_row, pages)
    )


def test_extracts_sample_articles_without_semantic_markup(spark, larger_sample_dir):
    pages = jobs.read_table(spark, larger_sample_dir, "pages")
    semantic_tag_pattern = "<(/?)(?:article|aside|div|footer|header|nav)[^>]*>"
    unmarked = pages.withColumn(
        "html", F.regexp_replace("html", semantic_tag_pattern, "<$1div>")
    )
    expected = rows_of(
        jobs.page_texts(spark, larger_sample_dir).select("page_id", "text")
    )
    actual = rows_of(TemplateExtractor().extract(unmarked).select("page_id", "text"))
    assert len(set(expected) - set(actual)) <= 0.01 * len(expected)
