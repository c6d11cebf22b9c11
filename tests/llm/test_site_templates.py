"""Tests for main text extraction from HTML pages. All pages and URLs are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from railshed.llm import jobs, site_templates
from railshed.llm.site_templates import extract_main_text, page_main_text
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("a < b &amp;lt; &#233;&eacute;&nbsp;\n c", "a < b &lt; éé c"),
        (
            "<title>t</title><h1>One</h1><p>un<b>bro</b>ken<br>two<p>three",
            "One unbroken two three",
        ),
        (
            '<script>a="</p><p>x"</script ><style>p{}</style><!-- <p>y --><P title="a>b">z</P>',
            "z",
        ),
        ("<p>kept<!-- never closed <p>lost", "kept"),
        ("<p>kept<script>never closed", "kept"),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li class=ad>x<li>d</ul>",
            "a b c d",
        ),
        (
            "<header>site</header><article><header><h1>Own</h1></header>body<footer>x</footer></article>y",
            "Own body",
        ),
        (
            '<main>a<aside>b</aside><form>c</form><div id="cookie-bar">d</div><p hidden>e</p></main>f',
            "a",
        ),
        (
            '<article>a</article><section class="comments"><article>b</article></section>',
            "a",
        ),
        (
            '<article>a <span class="ad">b<span>c</span>d</span>e</article><article>f</article>',
            "a e f",
        ),
        (
            '<article><h1>a</h1></article><div class="related"><article><h1>b</h1></article></div>',
            "a",
        ),
        (
            '<div id="header">a</div><div class="post-header"><h1>b</h1></div><p>c</p>',
            "b c",
        ),
        (
            '<form><div class="sidebar-layout"><nav>a</nav><main>b</main></div></form>',
            "b",
        ),
        ('<div class="post has-sidebar tag-social download">a</div>', "a"),
        (
            '<div><a href="/">Home</a> <a href=/b/>News</a></div><p>See <a href="/c">this</a> now.</p>',
            "See this now.",
        ),
        ('<div class="ad">Buy</div><article></article>', ""),
    ],
)
def test_extracts_main_text_from_single_page_markup(page, text):
    assert page_main_text(page, ()) == text


ARTICLE_TEXT = "The line opened in spring. Trains now run every six minutes."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            '<div class="sidebar">More</div><div class="content sidebar-right"><p>{}</p></div>',
            "{}",
        ),
        (
            '<h1>Title</h1><div class="sidebar-right"><p>{}</p><p class="share-bar">Share</p></div>',
            "Title {}",
        ),
        (
            "<form><nav>Home</nav><div><h1>Title</h1><p>{}</p></div><footer>Legal</footer></form>",
            "Title {}",
        ),
        (
            '<article class="post comments-open"><p>{}</p></article><div class="comments">Nice</div>',
            "{}",
        ),
        ('<article class="comments-open"><p>{}</p></article>', "{}"),
        (
            '<article>{}<h2 id="social-impact">A</h2><section id="related-work">B</section></article>',
            "{} A B",
        ),
        ("<main><p>{}</p></main><article><h2>Also read this</h2></article>", "{}"),
        (
            "<div><h1>Title</h1><p>{}</p></div><article>Also read this</article>",
            "Title {} Also read this",
        ),
        (
            '<main><p>{}</p><p><a href="/r">The report says so</a></p></main>',
            "{} The report says so",
        ),
        (
            '<article>Brief</article><div class="comments">'
            + "<p>{0}</p>" * 99
            + "</div>",
            "Brief",
        ),
        (
            '<main><article><h1>T</h1>Brief</article><div class="comment-list">'
            + "<p>{0}</p>" * 99,
            "T Brief",
        ),
        ('<div class="widget">' + "<p>{0}</p>" * 6 + "</div>", " ".join(["{0}"] * 6)),
        ('<nav>Home</nav><div class="ad">{}</div><footer>Legal</footer>', ""),
    ],
)
def test_keeps_article_text_inside_boilerplate_like_wrappers(page, text):
    assert page_main_text(page.format(ARTICLE_TEXT), ()) == text.format(ARTICLE_TEXT)


def test_character_references_of_any_length_are_decoded():
    page = f"a&#{'1' * 5000};b &#{'0' * 5000}233; &#{'0' * 5000};"
    assert (
        page_main_text(page, ())
        == "a\N{REPLACEMENT CHARACTER}b é \N{REPLACEMENT CHARACTER}"
    )


def test_handles_many_unclosed_elements():
    assert (
        page_main_text('<div class="sidebar-layout"><main>' * 50_000 + "kept", ())
        == "kept"
    )


def test_joins_blocks_with_custom_separator():
    assert (
        page_main_text("<h1>a</h1> <p>b\nc</p><p> </p><p>d</p>", (), separator="\n")
        == "a\nb c\nd"
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert page_main_text("<div>" * 50_000 + "deep" + "</span>" * 50_000, ()) == "deep"
    assert page_main_text("<article>" + "<p>word" * 100_000, ()) == " ".join(
        ["word"] * 100_000
    )


def extract_texts(spark, pages, **options):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


def test_removes_template_per_host_by_frequency_alone(spark):
    def make_page(index):
        return f'<div class="x{index}"><p>Welcome to us</p></div><div><p>Story {index} in full</p><p>Call us</p></div>'

    pages = [
        (f"{'https://me@A' if n % 2 else 'http://a'}.example:80/{n}", make_page(n))
        for n in range(6)
    ]
    pages += [
        ("https://b.example/1", make_page(6)),
        (None, make_page(7)),
        ("no address", make_page(8)),
    ]
    expected = [f"Story {n} in full" for n in range(6)]
    expected += [f"Welcome to us Story {n} in full Call us" for n in (6, 7, 8)]
    assert extract_texts(spark, pages, use_markup=False) == expected


def test_keeps_duplicate_articles_versions_and_shared_sentences(spark):
    sites = {
        "copies": [["The very same long story", f"Seen {n}"] for n in range(8)],
        "versions": [
            [
                f"The longest of all, number {n}",
                "First common part",
                "Second common part",
            ]
            for n in range(8)
        ],
        "shared": [
            [f"A story of its own, number {n}", *["Common line"] * (n % 2)]
            for n in range(12)
        ],
    }
    pages = [
        (f"//{host}.example", "<article><p>" + "<p>".join(parts))
        for host in sites
        for parts in sites[host]
    ]
    assert extract_texts(spark, pages) == [
        " ".join(parts) for articles in sites.values() for parts in articles
    ]


@pytest.mark.parametrize("titles", [3, 8])
def test_same_article_with_different_titles_is_not_a_template(spark, titles):
    page = "<title>No. {0}</title><h1>No. {0}</h1><div><div>{1}</div><div>The end.</div></div>"
    pages = [("//a.example", page.format(n, ARTICLE_TEXT)) for n in range(titles)]
    assert extract_texts(spark, pages) == [
        f"No. {n} {ARTICLE_TEXT} The end." for n in range(titles)
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_removed_blocks_match_reference_counts_per_host(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(site_templates, "MAX_BROADCAST_SUBTREES", max_broadcast)
    rng = random.Random(1)
    page_specs = [(rng.choice("aaabbc"), rng.sample(range(60), 3)) for _ in range(120)]
    counts = Counter((host, block) for host, blocks in page_specs for block in blocks)
    pages, expected = [], []
    for i, (host, blocks) in enumerate(page_specs):
        pages.append(
            (
                f"//{host}.example",
                f"<p>{i} {ARTICLE_TEXT}</p>"
                + "".join(f"<div>B{b}</div>" for b in blocks),
            )
        )
        expected.append(
            " ".join(
                [
                    f"{i} {ARTICLE_TEXT}",
                    *[f"B{block}" for block in blocks if counts[host, block] < 3],
                ]
            )
        )
    assert {count < 3 for count in counts.values()} == {True, False}
    assert extract_texts(spark, pages) == expected


def test_removes_boilerplate_repeated_in_every_article(spark):
    pages = [
        (
            "//a.example",
            f"<article><p>The story number {n}</p><p>Follow us</p></article>",
        )
        for n in range(5)
    ]
    assert extract_texts(spark, pages) == [f"The story number {n}" for n in range(5)]


def test_preserves_input_columns_and_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "//a.example", ""),
        *[(2, "//a.example", "<div>same</div>")] * 6,
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    extracted_df = extract_main_text(pages_df.selectExpr("'earlier' AS text", "*"))
    assert extracted_df.columns == [*pages_df.columns, "text"]
    assert_rows(
        extracted_df.select("page_id", "text"),
        [(None, ""), (1, ""), *[(2, "same")] * 6],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_job_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = "".join(re.findall("(?s)<article>.*</article>", page["html"] or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, data_dir), expected)
