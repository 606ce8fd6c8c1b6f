"""Test main text extraction on synthetic sites and pages."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import frame
from whalewake.llm.html_article import main_text
from whalewake.llm.html_extraction import extract_main_text
from whalewake.llm.html_tree import Page

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, **options) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    extracted_df = extract_main_text(frame(spark, PAGES_SCHEMA, rows), **options)
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


def non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return (
        f'<div class="k{page_id}"><b>Acme</b>{" " * page_id} Daily</div>'
        f"<div><p>Story {page_id} begins.</p><div>Try our app</div><p>It ends {page_id}.</p></div>"
        "<table><tr><td>Open 9 to 5</table>"
    )


@pytest.mark.parametrize("lookups", [None, "no_broadcast"])
def test_removes_repeated_subtrees_per_site(spark, request, lookups):
    if lookups:
        request.getfixturevalue(lookups)
    pages = [
        (f"https://Acme.test/{page_id}", non_semantic_page(page_id))
        for page_id in range(6)
    ]
    texts = extract_texts(
        spark, [*pages, ("https://other.test/", non_semantic_page(6))]
    )
    assert texts[:6] == [
        f"Story {page_id} begins. It ends {page_id}." for page_id in range(6)
    ]
    assert texts[6] == "Story 6 begins. Try our app It ends 6."


def test_removes_paragraph_only_if_on_nearly_all_pages(spark):
    def make_page(page_id):
        quote = "<p>A saying.</p>" * (page_id < 5)
        return (
            "http://a.test",
            f"<article><p>Own {page_id}.</p>{quote}<p>Like us!</p></article>",
        )

    texts = extract_texts(spark, [make_page(page_id) for page_id in range(10)])
    assert texts == [
        f"Own {page_id}." + " A saying." * (page_id < 5) for page_id in range(10)
    ]


def test_removes_small_section_boilerplate_but_keeps_embedded_quote(spark):
    def make_page(page_id):
        section = page_id % 20
        return "http://a.test", (
            f"<div>Welcome to desk {section} of our very own daily paper</div>"
            f"<div><p>Story {page_id}.</p><div>Quote {section}.</div><p>End {page_id}.</p></div>"
            f"<div>Write to the editors of desk {section} on any day</div>"
        )

    texts = extract_texts(spark, [make_page(page_id) for page_id in range(80)])
    assert texts == [f"Story {n}. Quote {n % 20}. End {n}." for n in range(80)]


@pytest.mark.parametrize(
    "html",
    [
        "<div><p>Lead</p><div><p>Own text {}</p></div></div>",
        "<div><div class=part><p>Lead</p></div><div class=part><p>Own text {}</p></div></div>",
        "<div><div id=title><h1>Lead</h1></div><div><p>Own text {}</p></div></div>",
        "<div><div>Lead</div><div>Own text {}</div></div>",
        "<article><div>Lead</div><div><p>Own text {}</p></div></article>",
    ],
)
def test_keeps_lead_shared_by_few_articles(html):
    subtree_frequencies = dict.fromkeys(Page(html.format(1)).subtree_hashes(), 0.05)
    assert main_text(Page(html.format(2)), subtree_frequencies) == "Lead Own text 2"


def test_duplicate_pages_and_articles_are_not_boilerplate(spark):
    same_page = [("http://a.test", "<div><p>Same</p><p>page</p></div>")] * 9
    article = "<article><h1>Same</h1><p>article</p></article>"
    same_article = [
        ("http://b.test", f"<div>{page_id}</div>{article}") for page_id in range(9)
    ]
    assert (
        extract_texts(spark, same_page + same_article)
        == ["Same page"] * 9 + ["Same article"] * 9
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a&amp;b &copy;&#x1F600;\n\t c&nbsp;d</p>", "a&b ©😀 c d"),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<ul><li>x<li>y</ul>",
            "unbroken line next x y",
        ),
        ("<p>1 < 2 &lt;b&gt; <a title='a>b' href=x>link</a></p>", "1 < 2 <b> link"),
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</STYLE><!-- <p> -->x',
            "x",
        ),
        ("<header>h</header><nav>n</nav><p>x</p><aside>a</aside><footer>f", "x"),
        (
            "<div id=cookieNotice>c</div><p class=read>x<span class=ad>b<span>u</span>y</span>",
            "x",
        ),
        (
            "<div role=banner>b</div><p hidden>h<p style='display: none'>d<p>x<form>f</form>",
            "x",
        ),
        ("<div><a href=1>Home</a> | <a href=2>About</a></div><p><a href=3>x</a>", "x"),
        (
            "<article><h1>T</h1><p>x</p><article><p>A long reply</p></article></article>",
            "T x",
        ),
        ("<article><p>x</p></article><div id=comments><article><p>A long reply", "x"),
        (
            "<div>Site</div><div><h1>T</h1><p>The body</p></div><div><p>A reply</div>",
            "T The body",
        ),
        (
            "<form><div class=sidebar-layout><h1>T</h1><p>x</p><div class=sidebar>s",
            "T x",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1><p>By</header><p>x",
            "T x",
        ),
        ("<article><h1>T</h1><div class='body has-ads tag-social'><p>x", "T x"),
        ("<header><h1>Site</h1><p>A long slogan</p></header><p>x", "x"),
        ("<table><tr><td>Site<tr><td>Side<td><h2>T</h2><p>Body</table>", "T Body"),
        (
            "<div id=a>Site</div><div><h2>T</h2><div>The<br>body</div></div>",
            "T The body",
        ),
        (
            "<div id=a>Site</div><div><div><p>One</div><div><p>and two</div></div>",
            "One and two",
        ),
        (
            "<div>Site</div><h1>T</h1><div>by me</div><p>Body</p><div>End</div>",
            "T by me Body",
        ),
        ("<table><tr><td>Price<td>5<tr><td>Size<td>7</table>", "Price 5 Size 7"),
        ("<p>See:</p><div>A longer block</div>", "See: A longer block"),
        ("<div>Site</div><main><p>Body</p></main>", "Body"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("x</div></p>y<div class='cut", "x y"),
        ("x<script>never closed<p>y", "x"),
        (
            "&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";",
            "A\N{REPLACEMENT CHARACTER}",
        ),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert main_text(Page(html), {}) == expected


@given(
    st.lists(
        st.sampled_from([*"<>/&;\"'= x", "<p", "</p>", "<nav>", "<a href>", "<!--"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text(Page("".join(fragments)), {})
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = "<p>wörd</p>" * 30_000
    rows = [
        (1, None, None),
        (1, "", ""),
        (None, "no host", nested_html),
        (3, None, long_html),
    ]
    pages = frame(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 as text", "2 as _template", "3 as _site"
    )
    result = extract_main_text(pages).orderBy("n_chars").collect()
    assert [row.text for row in result] == ["", "", "deep", " ".join(["wörd"] * 30_000)]
    assert {
        (row["_template"], row["_site"], row.n_chars - len(row.text)) for row in result
    } == {(2, 3, 0)}
